-- uses: snapshot_states
SELECT capture_id, auction_link, min(retrieval_time) AS first_seen, max(retrieval_time) AS last_seen,
       max(snapshot_seq) AS last_seq, arg_max(phase, snapshot_seq) AS last_phase
FROM snapshot_states
GROUP BY ALL
HAVING NOT bool_or(phase = 'ended')
   AND last_seen < (SELECT max(retrieval_time) - INTERVAL 1 DAY FROM auction_pages)
