-- uses: admissions
SELECT *, (sum(admitted - started) OVER cycles)::BIGINT AS waiting,
       sum(admitted - started) OVER cycles > 0 AS is_backlogged
FROM (SELECT e.collector_id, e.cycle_no, count(a.event_seq) AS admitted,
             count(*) FILTER (e.kind = 'started') AS started
      FROM (SELECT DISTINCT * FROM link_events) e LEFT JOIN admissions a ON a.event_seq = e.event_seq
      GROUP BY ALL)
WINDOW cycles AS (PARTITION BY collector_id ORDER BY cycle_no)
