-- uses: merged_bids, clean_bids
SELECT m.*,
       CASE WHEN c.price IS NULL THEN 'inserted'
            WHEN (m.bidder, m.bid_method, m.seconds_remaining, m.retrieval_time, m.lock_state) IS DISTINCT FROM
                 (c.bidder, c.bid_method, c.seconds_remaining, c.retrieval_time, c.lock_state) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM merged_bids m LEFT JOIN clean_bids c ON c.auction_id = m.auction_id AND c.price = m.price
