-- uses: auction_summary
SELECT item_id, item_name, voucher,
       count(duration) AS count_timed, count(duration_when_locked) AS count_locked,
       min(duration) AS min_duration,
       max(duration) AS max_duration,
       avg(duration) AS avg_duration,
       stddev_samp(duration) AS stddev_duration,
       min(duration_when_locked) AS min_duration_when_locked,
       max(duration_when_locked) AS max_duration_when_locked,
       avg(duration_when_locked) AS avg_duration_when_locked,
       stddev_samp(duration_when_locked) AS stddev_duration_when_locked
FROM auction_summary
WHERE winner <> 'No Winner'
GROUP BY ALL
