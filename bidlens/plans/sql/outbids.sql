-- uses: clean_bids
SELECT a.auction_id, a.bidder, b.bidder AS rival
FROM clean_bids a JOIN clean_bids b ON b.auction_id = a.auction_id AND b.price = a.price + 0.01
WHERE a.bidder <> b.bidder
