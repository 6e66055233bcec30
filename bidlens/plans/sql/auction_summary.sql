-- uses: clean_auctions, clean_bids
SELECT a.auction_id, item_id, item_name, winner, win_price, actual_price, voucher, bidomatic_on,
       date_sub('second', min(retrieval_time), max(retrieval_time)) AS duration,
       coalesce(bool_or(lock_state), false) AS is_auction_locked,
       date_sub('second', min(retrieval_time), min(retrieval_time) FILTER (lock_state))
           AS duration_when_locked,
       min(price) FILTER (lock_state) AS price_when_locked,
       count(price) AS count_total_bids,
       count(*) FILTER (bid_method = 'Single Bid') AS count_single_bid,
       count(*) FILTER (bid_method = 'BidOMatic') AS count_bidomatic,
       count(*) FILTER (bidder = winner) AS count_winner_bids
FROM clean_auctions a LEFT JOIN clean_bids b ON a.auction_id = b.auction_id
GROUP BY ALL
