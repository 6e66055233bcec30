-- uses: cohort_z_scores, cohort_features
WITH scores AS (
    UNPIVOT cohort_z_scores ON COLUMNS(* EXCLUDE bidder) INTO NAME score_name VALUE z_score
), readings AS (
    UNPIVOT (SELECT bidder, COLUMNS(* EXCLUDE bidder)::DOUBLE FROM cohort_features)
    ON COLUMNS(* EXCLUDE bidder) INTO NAME feature VALUE feature_value
)
SELECT s.bidder, feature, feature_value, z_score, if(z_score > 0, 'high', 'low') AS direction,
       (count(*) OVER (PARTITION BY s.bidder))::INTEGER AS flagged_features
FROM scores s JOIN readings r ON r.bidder = s.bidder AND score_name = 'z_score_' || feature
WHERE abs(z_score) >= 3
