-- uses: page_values, snapshot_states
SELECT capture_id, auction_link, snapshot_seq, row_pos::INTEGER AS row_pos,
       nullif(max(shown) FILTER (part = 'bidder'), '') AS bidder,
       max(money) FILTER (part = 'price') AS price,
       nullif(max(shown) FILTER (part = 'method'), '') AS bid_method
FROM page_values JOIN snapshot_states USING (capture_id, auction_link, snapshot_seq)
WHERE phase = 'live'
GROUP BY ALL
HAVING price IS NOT NULL
