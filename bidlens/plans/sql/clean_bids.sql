SELECT auction_id,
       (row_number() OVER (PARTITION BY auction_id ORDER BY price) - 1)::INTEGER AS bid_number,
       bidder, price, bid_method, seconds_remaining, retrieval_time, lock_state
FROM (
    SELECT * FROM bid_history
    QUALIFY row_number() OVER (
        PARTITION BY auction_id, price
        ORDER BY seconds_remaining IS NULL, retrieval_time, bidder NULLS LAST,
                 bid_method NULLS LAST, seconds_remaining, lock_state) = 1
)
