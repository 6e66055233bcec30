-- uses: clean_bids
WITH dated AS (
    SELECT *, retrieval_time::DATE AS date_actual,
           min(retrieval_time::DATE) OVER (PARTITION BY bidder) AS debut
    FROM clean_bids
), days AS (
    SELECT unnest(generate_series(min(date_actual), max(date_actual), INTERVAL 1 DAY))::DATE AS date_actual
    FROM dated
)
SELECT date_actual, week(date_actual)::INTEGER AS week_of_year, isodow(date_actual) > 5 AS weekend_indr,
       count(price) AS count_bids, count(DISTINCT auction_id) AS count_auctions,
       count(DISTINCT bidder) AS count_bidders,
       count(DISTINCT bidder) FILTER (debut = date_actual) AS new_bidders,
       (sum(count(price)) OVER (ORDER BY date_actual ROWS 6 PRECEDING))::BIGINT AS bids_last_7_days
FROM days LEFT JOIN dated USING (date_actual)
GROUP BY date_actual
