-- uses: cohort_z_scores
SELECT *, bidder AS cohort_bidder FROM cohort_z_scores
