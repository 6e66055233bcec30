SELECT capture_id, auction_link, count(*) AS count_pages, sum(copies - 1)::BIGINT AS repeated_pages,
       max(snapshot_seq) + 1 - count(*) AS lost_pages, avg(gap) AS avg_gap_seconds,
       max(gap) AS max_gap_seconds, count(*) FILTER (gap > 1) AS slow_polls
FROM (SELECT capture_id, auction_link, snapshot_seq, count(*) AS copies,
             date_sub('second', lag(retrieval_time) OVER polls, retrieval_time) AS gap
      FROM auction_pages
      GROUP BY capture_id, auction_link, snapshot_seq, retrieval_time
      WINDOW polls AS (PARTITION BY capture_id, auction_link ORDER BY snapshot_seq))
GROUP BY ALL
