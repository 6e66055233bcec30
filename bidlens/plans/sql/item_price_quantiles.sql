-- uses: clean_auctions
SELECT item_id, voucher, n AS count_auctions,
       prices[(10 * n + 99) // 100] AS p10_win_price,
       prices[(50 * n + 99) // 100] AS p50_win_price,
       prices[(90 * n + 99) // 100] AS p90_win_price
FROM (SELECT item_id, voucher, count(*) AS n, list(win_price ORDER BY win_price) AS prices
      FROM clean_auctions WHERE winner <> 'No Winner' GROUP BY ALL)
