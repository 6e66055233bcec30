SELECT auction_id, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(DISTINCT price) AS count_bids, count(DISTINCT bidder) AS count_bidders,
       max(price) AS max_price, bool_or(lock_state) AS any_locked
FROM (SELECT *, date_trunc('minute', retrieval_time) - to_minutes(unnest(range(5))) AS window_start
      FROM bid_history)
GROUP BY auction_id, window_start
