WITH checked AS (
    SELECT 'auction' AS table_name, auction_id, auction_id AS row_key, a::VARCHAR AS whole_row,
           item_name IS NULL OR winner IS NULL AS incomplete,
           auction_id NOT IN (SELECT auction_id FROM bid_history) AS unmatched
    FROM auction a
    UNION ALL
    SELECT 'bid_history', auction_id, (auction_id, price)::VARCHAR, b::VARCHAR,
           bidder IS NULL OR bid_method IS NULL, auction_id NOT IN (SELECT auction_id FROM auction)
    FROM bid_history b
), totals AS (
    SELECT table_name, count(*) AS row_count,
           count(DISTINCT row_key) FILTER (copies > 1) AS repeated_keys,
           count(*) - count(DISTINCT row_key) AS surplus_rows,
           count(*) - count(DISTINCT whole_row) AS identical_rows,
           count(*) FILTER (incomplete) AS null_required,
           count(DISTINCT auction_id) FILTER (unmatched) AS unmatched_auctions
    FROM (SELECT *, count(*) OVER (PARTITION BY table_name, row_key) AS copies FROM checked)
    GROUP BY table_name
), both_tables AS (
    SELECT table_name, coalesce(COLUMNS(* EXCLUDE table_name), 0)
    FROM (VALUES ('auction'), ('bid_history')) t(table_name) LEFT JOIN totals USING (table_name)
)
SELECT table_name, rule_name, violations, row_count
FROM (UNPIVOT both_tables ON COLUMNS(* EXCLUDE (table_name, row_count))
      INTO NAME rule_name VALUE violations)
