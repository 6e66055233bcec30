-- uses: sales
SELECT isodow(closed_at)::INTEGER AS day_of_week, hour(closed_at)::INTEGER AS hour_of_day,
       count(*) AS count_auctions, avg(win_price) AS avg_win_price,
       avg(win_price::DOUBLE / actual_price::DOUBLE) AS avg_price_share, avg(bidders) AS avg_bidders
FROM sales
WHERE actual_price > 0
GROUP BY ALL
