-- uses: clean_bids
SELECT * REPLACE (nullif(auction_id, '') AS auction_id, nullif(bidder, '') AS bidder,
                  nullif(bid_method, '') AS bid_method,
                  date_trunc('second', retrieval_time) AS retrieval_time)
FROM clean_bids
