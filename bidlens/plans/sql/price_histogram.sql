-- uses: banded_auctions
SELECT small_bucket, count(*) AS count_auctions,
       min(actual_price) AS min_actual_price, max(actual_price) AS max_actual_price
FROM banded_auctions
GROUP BY ALL
