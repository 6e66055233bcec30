-- uses: admissions
WITH later AS (
    SELECT a.event_seq AS admitted_seq, collector_id, auction_link, a.ts AS admitted_at,
           e.event_seq, e.kind, e.ts,
           min(e.event_seq) FILTER (e.kind = 'completed') OVER (PARTITION BY a.event_seq) AS completed_seq
    FROM admissions a JOIN link_events e USING (collector_id, auction_link)
    WHERE e.event_seq >= a.event_seq
), stays AS (
    SELECT admitted_seq, collector_id, auction_link, admitted_at,
           arg_min(ts, event_seq) FILTER (kind = 'started') AS started_at,
           arg_min(ts, event_seq) FILTER (kind = 'completed') AS completed_at
    FROM later
    WHERE completed_seq IS NULL OR event_seq <= completed_seq
    GROUP BY ALL
)
SELECT *, date_sub('second', admitted_at, started_at) AS wait_seconds,
       date_sub('second', started_at, completed_at) AS watch_seconds,
       CASE WHEN completed_at IS NOT NULL THEN 'completed'
            WHEN started_at IS NOT NULL THEN 'watching' ELSE 'waiting' END AS status
FROM stays
