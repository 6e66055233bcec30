-- uses: stream_auction_close
SELECT auction_id, sum(auctions)::BIGINT AS auction_rows, sum(bids)::BIGINT AS bid_rows,
       sum(auctions * added)::BIGINT AS added_auction_rows, sum(bids * added)::BIGINT AS added_bid_rows
FROM (SELECT auction_id, 1 AS auctions, 0 AS bids, 0 AS added FROM auction
      UNION ALL SELECT auction_id, 0, 1, 0 FROM bid_history
      UNION ALL SELECT auction_id, 1, count_bids, 1 FROM stream_auction_close)
GROUP BY auction_id
