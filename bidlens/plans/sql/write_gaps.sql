SELECT last_modified, hour(last_modified)::INTEGER AS hour_of_day,
       date_sub('second', lag(last_modified) OVER (ORDER BY last_modified), last_modified) AS gap
FROM (SELECT DISTINCT last_modified FROM archive_objects)
QUALIFY gap IS NOT NULL
