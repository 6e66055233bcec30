-- uses: admissions
SELECT collector_id, auction_link, a.event_seq AS admitted_seq, a.cycle_no AS admitted_cycle,
       a.ts AS admitted_at, count(DISTINCT e.event_seq) FILTER (e.kind = 'seen') AS times_seen
FROM admissions a JOIN link_events e USING (collector_id, auction_link)
WHERE e.event_seq >= a.event_seq
GROUP BY ALL
HAVING count(*) FILTER (e.kind = 'completed') = 0
