SELECT collector_id, date_trunc('hour', ts) AS hour_start,
       count(DISTINCT event_seq) FILTER (kind = 'seen') AS seen,
       count(DISTINCT event_seq) FILTER (kind = 'started') AS started,
       count(DISTINCT event_seq) FILTER (kind = 'completed') AS completed
FROM link_events
GROUP BY ALL
