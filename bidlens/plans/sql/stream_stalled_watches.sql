SELECT collector_id, auction_link, event_seq AS started_seq, ts AS started_at
FROM (
    SELECT *, count(*) FILTER (pause > INTERVAL 12 HOUR)
                  OVER (PARTITION BY collector_id, auction_link ORDER BY ts) AS session_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY collector_id, auction_link ORDER BY ts) AS pause
          FROM link_events WHERE kind IN ('started', 'completed'))
)
WINDOW same_session AS (PARTITION BY collector_id, auction_link, session_no)
QUALIFY kind = 'started' AND event_seq = max(event_seq) OVER same_session
    AND row_number() OVER (PARTITION BY event_seq) = 1
    -- The limit of a watch has passed, even allowing for events that are still on their way.
    AND max(ts) OVER same_session + INTERVAL 12 HOUR <= max(ts) OVER () - INTERVAL 25 HOUR
