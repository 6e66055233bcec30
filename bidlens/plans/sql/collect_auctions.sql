-- uses: stream_auction_close
SELECT * EXCLUDE (capture_id, closed_at, count_bids, bids), count_bids AS archive_bids, count_bids AS csv_bids
FROM stream_auction_close
QUALIFY row_number() OVER (
    PARTITION BY auction_id ORDER BY closed_at DESC, capture_id DESC, auction_link DESC) = 1
