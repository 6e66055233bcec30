WITH runs AS (
    SELECT min(retrieval_time) AS opened, max(retrieval_time) AS closed FROM bid_history GROUP BY auction_id
), hours AS (
    SELECT opened, unnest(generate_series(date_trunc('hour', opened), closed, INTERVAL 1 HOUR)) AS hour_start
    FROM runs
), levels AS (
    SELECT hour_start, instant,
           (SELECT count(*) FROM runs r WHERE instant BETWEEN r.opened AND r.closed) AS running
    FROM (SELECT hour_start, greatest(hour_start, opened) AS instant FROM hours)
)
SELECT hour_start, count(*) AS count_auctions, max(running) AS peak_auctions,
       first(instant ORDER BY running DESC, instant) AS peak_at,
       (max(running) + 14) // 15 AS hosts_needed
FROM levels
GROUP BY hour_start
