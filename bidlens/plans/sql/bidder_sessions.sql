-- uses: clean_bids
WITH paused AS (
    SELECT *, retrieval_time - lag(retrieval_time) OVER (PARTITION BY bidder ORDER BY retrieval_time) AS pause
    FROM clean_bids WHERE bidder IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (pause IS NULL OR pause > INTERVAL 1800 SECOND)
                  OVER (PARTITION BY bidder ORDER BY retrieval_time) AS number
    FROM paused
)
SELECT bidder, number::INTEGER AS session_no,
       min(retrieval_time) AS session_start, max(retrieval_time) AS session_end,
       date_sub('second', session_start, session_end) AS duration_seconds,
       count(*) AS count_bids, count(DISTINCT auction_id) AS count_auctions
FROM numbered
GROUP BY bidder, number
