-- uses: user_z_scores, cohort_features
SELECT * FROM user_z_scores SEMI JOIN cohort_features USING (bidder)
