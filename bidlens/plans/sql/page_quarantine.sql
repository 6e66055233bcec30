-- uses: pages_until_close, auction_outcomes, auction_keys
SELECT DISTINCT capture_id, auction_link, snapshot_seq, retrieval_time, 'bad_link' AS reason
FROM auction_pages JOIN auction_keys USING (auction_link)
WHERE parse_error
UNION ALL
SELECT capture_id, auction_link, snapshot_seq, retrieval_time, if(phase = 'ended', 'bad_outcome', phase)
FROM pages_until_close
JOIN auction_keys USING (auction_link)
LEFT JOIN auction_outcomes USING (capture_id, auction_link)
WHERE NOT parse_error AND (phase = 'unreadable' OR (phase = 'ended' AND closed_at IS NULL))
