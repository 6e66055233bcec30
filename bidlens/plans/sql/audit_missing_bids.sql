-- uses: clean_auctions
SELECT auction_id, win_price, (win_price * 100)::BIGINT AS expected_bids,
       count(DISTINCT price) AS captured_bids,
       (win_price * 100)::BIGINT - count(DISTINCT price) AS missing_bids
FROM clean_auctions LEFT JOIN bid_history USING (auction_id)
GROUP BY auction_id, win_price
