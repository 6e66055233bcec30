-- uses: auction_keys, archived_auctions
WITH discovered AS (
    SELECT auction_id, min(ts)::DATE AS discovered_on,
           bool_or(kind = 'started') AS started, bool_or(kind = 'completed') AS completed,
           auction_id IN (SELECT auction_id FROM auction
                          UNION SELECT auction_id FROM archived_auctions) AS is_stored
    FROM link_events JOIN auction_keys USING (auction_link)
    WHERE NOT parse_error
    GROUP BY auction_id
)
SELECT discovered_on, count(*) AS count_discovered,
       count(*) FILTER (started) AS count_started,
       count(*) FILTER (completed) AS count_completed,
       count(*) FILTER (is_stored) AS count_stored,
       count(*) FILTER (completed AND NOT is_stored) AS count_lost,
       avg(is_stored::INT) AS stored_share
FROM discovered
GROUP BY discovered_on
