-- uses: user_summary, observation_span
SELECT * EXCLUDE (duration_active)
FROM user_summary
WHERE 4 * duration_active >= 3 * (SELECT span_seconds FROM observation_span) AND count_auctions >= 20
