-- uses: freshness_check
SELECT min(as_of) AS first_stale_at, max(as_of) AS last_stale_at,
       last(next_check ORDER BY as_of) AS recovered_at, count(*) AS count_checks,
       count(*) FILTER (needs_capacity) AS capacity_requests, max(age_seconds) AS max_age_seconds
FROM (SELECT *, count(*) FILTER (NOT is_stale) OVER (ORDER BY as_of) AS episode,
             lead(as_of) OVER (ORDER BY as_of) AS next_check
      FROM freshness_check)
WHERE is_stale
GROUP BY episode
