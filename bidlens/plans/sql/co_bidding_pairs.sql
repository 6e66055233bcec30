-- uses: clean_bids
WITH entries AS (
    SELECT auction_id, bidder, count(*) OVER (PARTITION BY bidder) AS auctions
    FROM (SELECT DISTINCT auction_id, bidder FROM clean_bids)
)
SELECT a.bidder AS bidder_a, b.bidder AS bidder_b, count(*) AS shared_auctions,
       a.auctions AS auctions_a, b.auctions AS auctions_b,
       count(*) / (a.auctions + b.auctions - count(*)) AS jaccard
FROM entries a JOIN entries b ON a.auction_id = b.auction_id AND a.bidder < b.bidder
GROUP BY a.bidder, b.bidder, a.auctions, b.auctions
HAVING count(*) >= 5
