SELECT *
FROM (SELECT DISTINCT * FROM link_events WHERE kind IN ('seen', 'completed'))
QUALIFY kind = 'seen'
    AND lag(kind) OVER (PARTITION BY collector_id, auction_link ORDER BY event_seq) IS DISTINCT FROM 'seen'
