-- uses: snapshot_states
SELECT * FROM snapshot_states
QUALIFY count(*) FILTER (phase = 'ended') OVER (
    PARTITION BY capture_id, auction_link ORDER BY snapshot_seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0
