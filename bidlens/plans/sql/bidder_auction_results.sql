-- uses: clean_auctions, clean_bids
SELECT bidder, auction_id, count(*) AS count_bids, min(price) AS entry_price, max(price) AS exit_price,
       count(*) / sum(count(*)) OVER (PARTITION BY auction_id) AS bid_share,
       (0.50 * count(*))::DECIMAL(22, 2) AS bid_cost, winner = bidder AS is_winner,
       ((winner = bidder)::INT * (actual_price - win_price) - 0.50 * count(*))::DECIMAL(22, 2) AS net_result
FROM clean_bids LEFT JOIN clean_auctions USING (auction_id)
GROUP BY bidder, auction_id, winner, actual_price, win_price
QUALIFY bidder IS NOT NULL
