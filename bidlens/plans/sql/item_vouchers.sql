-- uses: clean_auctions
SELECT item_id, item_name, count(*) AS count_auctions,
       coalesce(string_agg(DISTINCT voucher, ',' ORDER BY voucher), '') AS voucher_agg,
       count(DISTINCT actual_price) = 1 AS is_actual_price_stable
FROM clean_auctions
WHERE winner <> 'No Winner'
GROUP BY ALL
