SELECT min(retrieval_time) AS first_bid_at, max(retrieval_time) AS last_bid_at,
       date_sub('second', first_bid_at, last_bid_at) AS span_seconds
FROM bid_history
