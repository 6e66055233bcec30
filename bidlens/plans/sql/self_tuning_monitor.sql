WITH writes AS (
    SELECT written, date_sub('second', lag(written) OVER (ORDER BY written), written) AS gap
    FROM (SELECT DISTINCT last_modified - INTERVAL 5 HOUR AS written FROM archive_objects)
), learned AS (
    SELECT as_of, running_collectors, max(gap) AS longest
    FROM monitor_checks LEFT JOIN writes ON hour(written) = hour(as_of) AND written < as_of::DATE
    GROUP BY ALL
)
SELECT as_of, coalesce(longest, 86400) AS seconds_threshold, longest IS NOT NULL AS is_learned,
       date_sub('second', written, as_of) AS age_seconds,
       coalesce(age_seconds >= seconds_threshold, true) AS is_stale,
       is_stale AND running_collectors <= 3 AS needs_capacity
FROM learned ASOF LEFT JOIN writes ON as_of >= written
