-- uses: archived_auctions, archive_read_bids
WITH latest AS (
    SELECT * EXCLUDE (object_key, last_modified, record_no) FROM archived_auctions
    QUALIFY row_number() OVER (
        PARTITION BY auction_id ORDER BY last_modified DESC, object_key DESC, record_no DESC) = 1
)
SELECT * FROM latest
FULL JOIN (SELECT DISTINCT * EXCLUDE (object_key) FROM archive_read_bids) USING (auction_id)
