-- uses: clean_auctions, clean_bids
WITH RECURSIVE contests AS MATERIALIZED (
    SELECT unnest([winner, loser]) AS bidder, unnest([loser, winner]) AS opponent,
           unnest([true, false]) AS won
    FROM (SELECT DISTINCT auction_id, winner, bidder AS loser
          FROM clean_auctions JOIN clean_bids USING (auction_id)
          WHERE winner <> 'No Winner' AND winner <> bidder)
), ratings AS (
    SELECT DISTINCT 0 AS step, bidder, 1::DOUBLE AS strength FROM contests
    UNION ALL
    SELECT s.step + 1, s.bidder,
           (count(*) FILTER (won) + 1) / (2 / (s.strength + 1) + sum(1 / (s.strength + t.strength)))
    FROM contests c JOIN ratings s ON s.bidder = c.bidder JOIN ratings t ON t.bidder = c.opponent
    WHERE s.step < 20
    GROUP BY s.step, s.bidder, s.strength
)
SELECT bidder, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, strength
FROM ratings JOIN contests USING (bidder)
WHERE step = 20
GROUP BY bidder, strength
