-- uses: archived_auctions
SELECT * EXCLUDE (record_no) FROM archived_auctions
