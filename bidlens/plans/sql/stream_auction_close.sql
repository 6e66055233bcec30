-- uses: auction_outcomes, capture_bids
SELECT o.*, coalesce(count_bids, 0) AS count_bids, coalesce(bids, []) AS bids
FROM auction_outcomes o
LEFT JOIN (SELECT capture_id, auction_link, count(*) AS count_bids,
                  list(struct_pack(bid_number, bidder, price, bid_method, seconds_remaining,
                                   retrieval_time, lock_state) ORDER BY bid_number) AS bids
           FROM capture_bids GROUP BY ALL) USING (capture_id, auction_link)
