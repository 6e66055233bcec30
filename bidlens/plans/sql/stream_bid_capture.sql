-- uses: capture_bids
SELECT * FROM capture_bids
