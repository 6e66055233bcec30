-- uses: pages_until_close, visible_bids, auction_keys
WITH live AS (
    SELECT *, lag(timer) OVER (PARTITION BY capture_id, auction_link ORDER BY snapshot_seq) AS seconds_remaining
    FROM pages_until_close WHERE phase = 'live'
), sightings AS (
    SELECT * FROM live JOIN visible_bids USING (capture_id, auction_link, snapshot_seq)
    QUALIFY row_number() OVER (
        PARTITION BY capture_id, auction_link, price ORDER BY snapshot_seq, row_pos DESC) = 1
)
SELECT capture_id, auction_link, auction_id,
       (row_number() OVER (PARTITION BY capture_id, auction_link ORDER BY snapshot_seq, row_pos DESC) - 1)
           ::INTEGER AS bid_number,
       bidder, price, bid_method, seconds_remaining, retrieval_time, lock_state
FROM sightings JOIN auction_keys USING (auction_link)
WHERE NOT parse_error
