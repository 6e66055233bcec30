-- uses: archived_auctions, archive_read_bids, archive_manifest, clean_auctions, clean_bids
WITH mirrored AS (
    SELECT auction_id, actual_price FROM archived_auctions
    UNION ALL BY NAME
    SELECT auction_id, actual_price FROM clean_auctions JOIN archive_manifest USING (auction_id)
    WHERE auction_key IS NOT NULL AND auction_key NOT IN (SELECT object_key FROM archive_objects)
    UNION ALL BY NAME
    SELECT auction_id, bidder, price, retrieval_time FROM archive_read_bids
    UNION ALL BY NAME
    SELECT auction_id, bidder, price, retrieval_time FROM clean_bids JOIN archive_manifest USING (auction_id)
    WHERE bids_key IS NOT NULL AND bids_key NOT IN (SELECT object_key FROM archive_objects)
)
SELECT auction_id, count(actual_price) AS auction_rows, count(price) AS bid_rows,
       count(DISTINCT bidder) AS count_bidders, max(actual_price) AS max_actual_price,
       sum(price)::DECIMAL(22, 2) AS sum_price, max(retrieval_time) AS last_retrieval_time
FROM mirrored
GROUP BY auction_id
