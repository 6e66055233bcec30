-- uses: freshness_check
SELECT * FROM freshness_check
