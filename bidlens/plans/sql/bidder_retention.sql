-- uses: clean_bids
WITH active AS (
    SELECT DISTINCT bidder, date_trunc('week', retrieval_time)::DATE AS monday
    FROM clean_bids WHERE bidder IS NOT NULL
), chances AS (
    SELECT bidder, min(monday) AS first_week,
           unnest(generate_series(0, ((SELECT max(monday) FROM active) - min(monday)) // 7))::INTEGER
               AS weeks_later
    FROM active GROUP BY bidder
)
SELECT first_week, weeks_later, count(*) AS cohort_size, count(a.bidder) AS active_bidders,
       count(a.bidder) / count(*) AS retention
FROM chances c LEFT JOIN active a ON a.bidder = c.bidder AND a.monday = first_week + 7 * weeks_later
GROUP BY ALL
