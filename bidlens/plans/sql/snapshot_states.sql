-- uses: page_values
WITH pages AS (
    SELECT capture_id, auction_link, snapshot_seq, retrieval_time, list(part) AS parts,
           max(shown) FILTER (part = 'won_price') AS won_price, max(trimmed) FILTER (part = 'timer') AS clock
    FROM auction_pages LEFT JOIN page_values USING (capture_id, auction_link, snapshot_seq)
    GROUP BY ALL
)
SELECT capture_id, auction_link, snapshot_seq, retrieval_time,
       CASE WHEN regexp_matches(won_price, '[0-9]') THEN 'ended'
            WHEN won_price IS NOT NULL THEN 'pending'
            WHEN list_has_all(parts, ['timer', 'table']) THEN 'live'
            ELSE 'unreadable' END AS phase,
       CASE WHEN phase = 'live' AND regexp_full_match(clock, '[0-9]+:[0-9]+:[0-9]+')
            THEN try_cast(list_dot_product(split(clock, ':')::DOUBLE[], [3600, 60, 1]) AS INTEGER) END AS timer,
       CASE WHEN phase = 'live' THEN list_contains(parts, 'lock') END AS lock_state
FROM pages
