-- uses: write_gaps
SELECT hour_of_day, max(gap) AS seconds_threshold, count(*) AS count_gaps FROM write_gaps GROUP BY ALL
