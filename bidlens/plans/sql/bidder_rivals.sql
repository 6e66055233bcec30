-- uses: outbids
SELECT bidder,
       (row_number() OVER (PARTITION BY bidder ORDER BY count(*) DESC, rival))::INTEGER AS rival_rank,
       rival, count(*) AS times_outbid, count(DISTINCT auction_id) AS count_auctions,
       count(*) / sum(count(*)) OVER (PARTITION BY bidder) AS outbid_share
FROM outbids
GROUP BY bidder, rival
QUALIFY rival_rank <= 3
