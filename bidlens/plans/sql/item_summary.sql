-- uses: auction_summary
WITH measured AS (
    SELECT item_id, item_name, voucher, count(*) AS count_auctions,
           count(DISTINCT actual_price) = 1 AS is_actual_price_stable,
           -- Thousandths, rounded half up in whole numbers.
           (2000 * count(*) FILTER (bidomatic_on) + count(*)) // (2 * count(*)) AS automatic,
           (2000 * count(*) FILTER (is_auction_locked) + count(*)) // (2 * count(*)) AS locked,
           min(COLUMNS('^(.*price.*|duration.*|count_.*)$')) AS "min_\1",
           max(COLUMNS('^(.*price.*|duration.*|count_.*)$')) AS "max_\1",
           avg(COLUMNS('^(.*price.*|duration.*|count_.*)$')) AS "avg_\1",
           stddev_samp(COLUMNS('^(.*price.*|count_.*)$')) AS "stddev_\1"
    FROM auction_summary
    WHERE winner <> 'No Winner'
    GROUP BY item_id, item_name, voucher
)
SELECT item_id, item_name, voucher, count_auctions,
       COLUMNS('_win_price$'), is_actual_price_stable, COLUMNS('_actual_price$'),
       (automatic * 0.001)::DECIMAL(4, 3) AS bidomatic_on_ratio, COLUMNS('_duration$'),
       (locked * 0.001)::DECIMAL(4, 3) AS auctions_locked_ratio, COLUMNS('_duration_when_locked$'),
       COLUMNS('_price_when_locked$'), COLUMNS('_count_total_bids$'), COLUMNS('_count_single_bid$'),
       COLUMNS('_count_bidomatic$'), COLUMNS('_count_winner_bids$')
FROM measured
