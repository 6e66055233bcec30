-- uses: pages_until_close, visible_bids, capture_bids, auction_outcomes
WITH live AS (
    SELECT capture_id, auction_link, snapshot_seq,
           coalesce(snapshot_seq - lag(snapshot_seq) OVER polls > 1, false) AS after_outage
    FROM pages_until_close
    WHERE phase = 'live'
    WINDOW polls AS (PARTITION BY capture_id, auction_link ORDER BY snapshot_seq)
), firsts AS (
    SELECT capture_id, auction_link, price, min(snapshot_seq) AS snapshot_seq
    FROM visible_bids SEMI JOIN capture_bids USING (capture_id, auction_link, price)
    GROUP BY ALL
), gaps AS (
    SELECT *, greatest(100 * (price - lag(price, 1, 0) OVER steps) - 1, 0) AS missed,
           CASE WHEN row_number() OVER steps = 1 THEN 'start'
                WHEN after_outage THEN 'outage' ELSE 'burst' END AS cause
    FROM firsts JOIN live USING (capture_id, auction_link, snapshot_seq)
    WINDOW steps AS (PARTITION BY capture_id, auction_link ORDER BY price)
)
SELECT capture_id, auction_link, count(*) AS captured_bids,
       sum(if(cause = 'start', missed, 0))::BIGINT AS missed_at_start,
       sum(if(cause = 'burst', missed, 0))::BIGINT AS missed_in_bursts,
       sum(if(cause = 'outage', missed, 0))::BIGINT AS missed_in_outages,
       (100 * (win_price - least(max(price), win_price)))::BIGINT AS missed_at_close
FROM gaps LEFT JOIN auction_outcomes USING (capture_id, auction_link)
GROUP BY capture_id, auction_link, win_price
