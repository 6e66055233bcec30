SELECT object_key, CASE WHEN contains(object_key, '/') THEN split_part(object_key, '/', 1) END AS prefix,
       last_modified, strlen(csv_text) AS size_bytes,
       date_sub('second', last_modified, (SELECT max(as_of) FROM monitor_checks)) AS age_seconds
FROM archive_objects
