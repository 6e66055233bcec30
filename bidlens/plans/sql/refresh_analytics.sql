-- uses: audit_missing_bids, item_summary, price_histogram, user_z_scores, cohort_features
SELECT 'clean_bids' AS relation_name, count(*) AS row_count, 8 AS column_count FROM clean_bids
UNION ALL SELECT 'clean_auctions', count(*), 9 FROM clean_auctions
UNION ALL SELECT 'auction_summary', count(*), 16 FROM auction_summary
UNION ALL SELECT 'audit_missing_bids', count(*), 5 FROM audit_missing_bids
UNION ALL SELECT 'item_summary', count(*), 41 FROM item_summary
UNION ALL SELECT 'price_histogram', count(*), 4 FROM price_histogram
UNION ALL SELECT 'user_summary', count(*), 15 FROM user_summary
UNION ALL SELECT 'user_z_scores', count(*), 11 FROM user_z_scores
UNION ALL SELECT 'cohort_features', count(*), 14 FROM cohort_features
UNION ALL SELECT 'date_dimension', DATE '2050-01-01' - DATE '1970-01-01', 29
