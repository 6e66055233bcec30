-- uses: sales
SELECT s.auction_id, s.item_id, s.closed_at, s.win_price,
       count(p.win_price) AS prior_auctions, avg(p.win_price) AS prior_avg_price,
       min(p.win_price) AS prior_min_price, max(p.win_price) AS prior_max_price
FROM sales s
LEFT JOIN sales p ON p.item_id = s.item_id
                 AND p.closed_at < s.closed_at AND p.closed_at >= s.closed_at - INTERVAL 7 DAY
GROUP BY ALL
