SELECT as_of, running_collectors, last_modified AS newest_modified,
       date_sub('second', last_modified, as_of) AS age_seconds,
       -- Tolerated seconds of silence for the hours 0 to 23.
       [6939, 3728, 2264, 3975, 2168, 3727, 2995, 4927, 4911, 6049, 4736, 5044,
        3167, 2153, 2867, 1494, 1665, 2700, 4419, 3361, 2422, 2576, 2069, 4368][hour(as_of) + 1]
           AS seconds_threshold,
       coalesce(age_seconds >= seconds_threshold, true) AS is_stale,
       is_stale AND running_collectors <= 3 AS needs_capacity
FROM monitor_checks
ASOF LEFT JOIN (SELECT DISTINCT last_modified FROM archive_objects) ON as_of >= last_modified
