-- uses: clean_auctions
WITH expected AS (
    SELECT auction_id, win_price,
           (unnest(generate_series(1, (win_price * 100)::BIGINT)) * 0.01)::DECIMAL(12, 2) AS price
    FROM clean_auctions
), missing AS (
    SELECT *, price * 100 - row_number() OVER (PARTITION BY auction_id ORDER BY price) AS run
    FROM expected ANTI JOIN bid_history USING (auction_id, price)
)
SELECT auction_id, min(price) AS first_price, max(price) AS last_price, count(*) AS missing_bids,
       CASE WHEN min(price) = 0.01 AND max(price) = win_price THEN 'whole'
            WHEN min(price) = 0.01 THEN 'start'
            WHEN max(price) = win_price THEN 'end'
            ELSE 'middle' END AS gap_place
FROM missing
GROUP BY auction_id, win_price, run
