-- uses: clean_auctions
WITH exits AS (
    SELECT win_price AS price, true AS closed FROM clean_auctions WHERE winner <> 'No Winner'
    UNION ALL
    SELECT max(price), false FROM bid_history ANTI JOIN auction USING (auction_id) GROUP BY auction_id
), steps AS (
    SELECT price, (SELECT count(*) FROM exits later WHERE later.price >= e.price) AS at_risk,
           count(*) AS count_closed
    FROM exits e WHERE closed GROUP BY price
)
SELECT *, count_closed / at_risk AS hazard,
       product(1 - count_closed / at_risk) OVER (ORDER BY price) AS survival
FROM steps
