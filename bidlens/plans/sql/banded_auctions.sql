-- uses: auction_summary
SELECT *,
       len([edge FOR edge IN range(0, 101, 5) IF edge <= actual_price])::INTEGER AS small_bucket,
       len([edge FOR edge IN range(100, 501, 20) IF edge <= actual_price])::INTEGER AS large_bucket
FROM auction_summary
WHERE winner <> 'No Winner'
