-- uses: sales
SELECT CASE grouping(item_id, week_start) WHEN 0 THEN 'item_week' WHEN 1 THEN 'item' ELSE 'total' END
           AS grain,
       item_id, week_start, count(*) AS count_auctions,
       count(*) FILTER (51 * win_price < actual_price) AS loss_auctions,
       sum(51 * win_price)::DECIMAL(22, 2) AS revenue,
       sum(actual_price)::DECIMAL(22, 2) AS retail_value,
       sum(51 * win_price - actual_price)::DECIMAL(22, 2) AS margin
FROM (SELECT *, date_trunc('week', closed_at)::DATE AS week_start FROM sales)
GROUP BY ROLLUP (item_id, week_start)
HAVING count(*) > 0
