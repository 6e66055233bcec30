-- uses: user_summary
SELECT bidder,
       (COLUMNS(* EXCLUDE bidder) - avg(COLUMNS(* EXCLUDE bidder)) OVER ())
           / nullif(stddev_samp(COLUMNS(* EXCLUDE bidder)) OVER (), 0) AS "z_score_\0"
FROM (SELECT bidder, COLUMNS('^(count_.*|.*_ratio|bids_per_.*|.*_seconds)$') FROM user_summary)
