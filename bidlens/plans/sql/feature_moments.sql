-- uses: user_summary
SELECT COLUMNS('_count_bids$'), COLUMNS('_bidomatic_ratio$'), COLUMNS('_voucher_bid_ratio$'),
       COLUMNS('_count_auctions$'), COLUMNS('_active_days_ratio$'), COLUMNS('_bids_per_active_day$'),
       COLUMNS('_avg_bid_response'), COLUMNS('_max_bid_response'), COLUMNS('_bid_back_ratio$'),
       COLUMNS('_max_bid_ratio$')
FROM (SELECT avg(COLUMNS(*)) AS "avg_\0", stddev_samp(COLUMNS(*)) AS "stddev_\0"
      FROM (SELECT COLUMNS('^(count_.*|.*_ratio|bids_per_.*|.*_seconds)$') FROM user_summary))
