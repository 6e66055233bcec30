-- uses: clean_auctions, clean_bids
SELECT auction_id, item_id, item_name, auction_link, winner, win_price, actual_price,
       bid_number, bidder, price, bid_method, seconds_remaining, retrieval_time
FROM clean_auctions LEFT JOIN clean_bids USING (auction_id)
QUALIFY row_number() OVER (PARTITION BY auction_id ORDER BY bid_number DESC) <= 10
