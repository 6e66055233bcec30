-- uses: clean_auctions, clean_bids
SELECT *
FROM clean_auctions
JOIN (SELECT auction_id, max(retrieval_time) AS closed_at, count(DISTINCT bidder) AS bidders
      FROM clean_bids GROUP BY auction_id) USING (auction_id)
WHERE winner <> 'No Winner'
