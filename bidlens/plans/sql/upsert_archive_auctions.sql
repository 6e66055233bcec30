-- uses: archived_auctions, clean_auctions
WITH latest AS (
    SELECT * EXCLUDE (object_key, last_modified, record_no) FROM archived_auctions
    QUALIFY row_number() OVER (
        PARTITION BY auction_id ORDER BY last_modified DESC, object_key DESC, record_no DESC) = 1
)
SELECT l.*, CASE WHEN c.auction_id IS NULL THEN 'inserted'
                 WHEN l IS DISTINCT FROM c THEN 'updated' ELSE 'unchanged' END AS merge_action
FROM latest l LEFT JOIN clean_auctions c ON c.auction_id = l.auction_id
UNION ALL
SELECT *, 'unchanged' FROM clean_auctions ANTI JOIN latest USING (auction_id)
