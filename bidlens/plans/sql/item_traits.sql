-- uses: auction_summary
SELECT item_id, count(*) AS count_auctions, count(DISTINCT actual_price) = 1 AS is_actual_price_stable,
       ((2000 * count(*) FILTER (bidomatic_on) + count(*)) // (2 * count(*)) * 0.001)::DECIMAL(4, 3)
           AS bidomatic_on_ratio,
       ((2000 * count(*) FILTER (is_auction_locked) + count(*)) // (2 * count(*)) * 0.001)::DECIMAL(4, 3)
           AS auctions_locked_ratio
FROM auction_summary
WHERE winner <> 'No Winner'
GROUP BY item_id
