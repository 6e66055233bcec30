-- uses: clean_bids
WITH days AS (
    SELECT retrieval_time::DATE AS d, count(*) AS count_bids FROM clean_bids GROUP BY ALL
)
SELECT strftime(d, '%Y%m%d')::INTEGER AS date_dim_id,
       d AS date_actual,
       epoch(d)::BIGINT AS epoch,
       day(d) || CASE WHEN day(d) IN (1, 21, 31) THEN 'st' WHEN day(d) IN (2, 22) THEN 'nd'
                      WHEN day(d) IN (3, 23) THEN 'rd' ELSE 'th' END AS day_suffix,
       printf('%-9s', dayname(d)) AS day_name,
       isodow(d)::INTEGER AS day_of_week,
       day(d)::INTEGER AS day_of_month,
       (date_diff('day', date_trunc('quarter', d), d) + 1)::INTEGER AS day_of_quarter,
       dayofyear(d)::INTEGER AS day_of_year,
       ((day(d) + 6) // 7)::INTEGER AS week_of_month,
       week(d)::INTEGER AS week_of_year,
       strftime(d, '%Y-W%V-%u') AS week_of_year_iso,
       month(d)::INTEGER AS month_actual,
       printf('%-9s', monthname(d)) AS month_name,
       monthname(d)[:3] AS month_name_abbreviated,
       quarter(d)::INTEGER AS quarter_actual,
       ['First', 'Second', 'Third', 'Fourth'][quarter(d)] AS quarter_name,
       isoyear(d)::INTEGER AS year_actual,
       time_bucket(INTERVAL 1 WEEK, d) AS first_day_of_week,
       first_day_of_week + 6 AS last_day_of_week,
       make_date(year(d), month(d), 1) AS first_day_of_month,
       last_day(d) AS last_day_of_month,
       make_date(year(d), 3 * quarter(d) - 2, 1) AS first_day_of_quarter,
       last_day(make_date(year(d), 3 * quarter(d), 1)) AS last_day_of_quarter,
       make_date(isoyear(d), 1, 1) AS first_day_of_year,
       make_date(isoyear(d), 12, 31) AS last_day_of_year,
       strftime(d, '%m%Y') AS mmyyyy,
       strftime(d, '%m%d%Y  ') AS mmddyyyy,
       isodow(d) > 5 AS weekend_indr,
       count_bids
FROM days
