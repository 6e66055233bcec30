-- uses: clean_auctions, clean_bids
WITH bids AS (
    SELECT b.*, voucher,
           date_sub('second', lag(retrieval_time) OVER by_price, retrieval_time) AS response,
           lag(bidder, 2) OVER by_price = bidder AND lag(bidder) OVER by_price <> bidder AS bid_back,
           count(*) OVER (PARTITION BY auction_id, bidder) / count(*) OVER (PARTITION BY auction_id)
               AS bid_share
    FROM clean_bids b LEFT JOIN clean_auctions USING (auction_id)
    WINDOW by_price AS (PARTITION BY auction_id ORDER BY price)
), winnings AS (
    SELECT winner AS bidder, sum(actual_price) AS won FROM clean_auctions WHERE voucher IS NULL GROUP BY ALL
)
SELECT bidder, count(*) AS count_bids,
       count(*) FILTER (bid_method = 'BidOMatic') / count(*) AS bidomatic_ratio,
       count(voucher) / count(*) AS voucher_bid_ratio,
       count(DISTINCT auction_id) AS count_auctions,
       count(DISTINCT retrieval_time::DATE) / (max(retrieval_time)::DATE - min(retrieval_time)::DATE + 1)
           AS active_days_ratio,
       count(*) / count(DISTINCT retrieval_time::DATE) AS bids_per_active_day,
       avg(response) AS avg_bid_response_time_seconds,
       max(response) AS max_bid_response_time_seconds,
       count(*) FILTER (bid_back) / count(*) AS bid_back_ratio,
       max(bid_share) AS max_bid_ratio,
       coalesce(won, 0)::DECIMAL(22, 2) AS sum_value_won_less_vouchers,
       coalesce(won, 0)::DOUBLE / count(DISTINCT auction_id) AS sum_value_won_less_vouchers_per_auction,
       (0.50 * count(*) FILTER (voucher IS NULL))::DECIMAL(22, 2) AS cost_bids_less_vouchers,
       date_sub('second', min(retrieval_time), max(retrieval_time)) AS duration_active
FROM bids LEFT JOIN winnings USING (bidder)
WHERE bidder IS NOT NULL
GROUP BY bidder, won
