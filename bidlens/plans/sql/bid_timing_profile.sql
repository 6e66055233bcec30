-- uses: clean_auctions, clean_bids
SELECT bid_method, CASE WHEN seconds_remaining > 10 THEN 11 ELSE seconds_remaining END AS timer_second,
       lock_state, count(*) AS count_bids, count(*) FILTER (price = win_price) AS winning_bids,
       avg((price = win_price)::INT) AS win_rate
FROM clean_bids JOIN clean_auctions USING (auction_id)
WHERE winner <> 'No Winner'
GROUP BY ALL
