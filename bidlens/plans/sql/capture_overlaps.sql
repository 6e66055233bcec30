-- uses: auction_keys
WITH spans AS (
    SELECT auction_id, capture_id, auction_link, min(retrieval_time) AS opened, max(retrieval_time) AS closed
    FROM auction_pages JOIN auction_keys USING (auction_link) GROUP BY ALL
)
SELECT auction_id, a.capture_id AS capture_id_a, a.auction_link AS auction_link_a,
       b.capture_id AS capture_id_b, b.auction_link AS auction_link_b,
       greatest(a.opened, b.opened) AS overlap_start, least(a.closed, b.closed) AS overlap_end,
       date_sub('second', overlap_start, overlap_end) AS overlap_seconds
FROM spans a JOIN spans b USING (auction_id)
WHERE (a.capture_id, a.auction_link) < (b.capture_id, b.auction_link) AND overlap_start <= overlap_end
