-- uses: freshness_check, write_gaps
WITH cut AS (
    SELECT max(as_of) - INTERVAL 14 DAY FROM monitor_checks
), learned AS (
    SELECT hour_of_day, max(gap) AS gap FROM write_gaps WHERE last_modified < (FROM cut) GROUP BY ALL
)
SELECT hour(as_of)::INTEGER AS hour_of_day, count(*) AS count_checks,
       seconds_threshold::BIGINT AS builtin_threshold, coalesce(gap, 86400) AS derived_threshold,
       count(*) FILTER (is_stale) AS stale_builtin,
       count(*) FILTER (age_seconds IS NULL OR age_seconds >= coalesce(gap, 86400)) AS stale_derived
FROM freshness_check LEFT JOIN learned ON learned.hour_of_day = hour(as_of)
WHERE as_of >= (FROM cut)
GROUP BY ALL
