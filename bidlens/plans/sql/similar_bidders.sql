-- uses: cohort_z_scores
WITH points AS (
    SELECT bidder, [least(greatest(coalesce(z, 0), -3), 3) FOR z IN scores] AS point
    FROM (SELECT bidder, list_value(*COLUMNS('^z_score_')) AS scores FROM cohort_z_scores)
), pairs AS (
    SELECT a.bidder, b.bidder AS neighbour, list_distance(a.point, b.point) AS distance
    FROM points a JOIN points b ON a.bidder <> b.bidder
)
SELECT bidder,
       (row_number() OVER (PARTITION BY bidder ORDER BY distance, neighbour))::INTEGER AS neighbour_rank,
       neighbour, distance
FROM pairs
QUALIFY neighbour_rank <= 5
