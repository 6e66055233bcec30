-- uses: co_bidding_pairs
WITH RECURSIVE links AS (
    SELECT unnest([bidder_a, bidder_b]) AS bidder, unnest([bidder_b, bidder_a]) AS partner
    FROM co_bidding_pairs
    WHERE 10 * shared_auctions >= 3 * (auctions_a + auctions_b - shared_auctions)
), reach AS (
    SELECT bidder, bidder AS member FROM links
    UNION
    SELECT r.bidder, l.partner FROM reach r JOIN links l ON l.bidder = r.member
)
SELECT bidder, min(member) AS ring_id, count(*) AS ring_size,
       (SELECT count(*) FROM links l WHERE l.bidder = r.bidder) AS count_links
FROM reach r
GROUP BY bidder
