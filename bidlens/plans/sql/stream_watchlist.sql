-- uses: discover_links
SELECT auction_link, min(retrieval_time) AS first_seen, max(retrieval_time) AS last_seen,
       min(seconds_remaining) AS min_seconds_remaining, max(current_price) AS max_price
FROM discover_links JOIN listing_pages USING (collector_id, cycle_no)
GROUP BY auction_link
