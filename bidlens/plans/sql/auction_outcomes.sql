-- uses: pages_until_close, page_values, auction_keys
SELECT capture_id, auction_id, item_id, item_name, auction_link,
       nullif(max(shown) FILTER (part = 'winner'), '') AS winner,
       max(money) FILTER (part = 'won_price') AS win_price,
       if(winner = 'No Winner', 0, max(money) FILTER (part = 'retail'))::DECIMAL(12, 2) AS actual_price,
       nullif(max(shown) FILTER (part = 'voucher'), '') AS voucher,
       nullif(bool_or(part = 'bidomatic'), false) AS bidomatic_on, retrieval_time AS closed_at
FROM pages_until_close
JOIN page_values USING (capture_id, auction_link, snapshot_seq)
JOIN auction_keys USING (auction_link)
WHERE phase = 'ended' AND NOT parse_error
GROUP BY capture_id, auction_id, item_id, item_name, auction_link, retrieval_time
HAVING bool_or(part = 'winner') AND win_price IS NOT NULL AND actual_price IS NOT NULL
