-- uses: clean_bids, outbids
WITH RECURSIVE nodes AS MATERIALIZED (
    SELECT bidder, count(*) OVER () AS n,
           (SELECT count(*) FROM outbids o WHERE o.rival = b.bidder) AS outbids,
           (SELECT count(*) FROM outbids o WHERE o.bidder = b.bidder) AS times_outbid
    FROM (SELECT DISTINCT bidder FROM clean_bids WHERE bidder IS NOT NULL) b
), scores AS (
    SELECT 0 AS step, bidder, times_outbid, 1 / n AS score FROM nodes
    UNION ALL
    SELECT step + 1, bidder, nodes.times_outbid, 0.15 / n + 0.85 * (coalesce(inflow, 0) + idle / n)
    FROM (SELECT *, sum(if(times_outbid = 0, score, 0)) OVER () AS idle FROM scores)
    JOIN nodes USING (bidder)
    LEFT JOIN (SELECT rival AS bidder, sum(score / times_outbid) AS inflow
               FROM scores JOIN outbids USING (bidder) GROUP BY rival) USING (bidder)
    WHERE step < 20
)
SELECT bidder, score, nodes.outbids, nodes.times_outbid
FROM scores JOIN nodes USING (bidder)
WHERE step = 20
