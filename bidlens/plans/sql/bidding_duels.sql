-- uses: clean_bids
WITH steps AS (
    SELECT a.auction_id, a.price AS low, b.price AS high, a.bidder, b.bidder AS rival,
           list_sort([a.bidder, b.bidder]) AS pair, [a.retrieval_time, b.retrieval_time] AS times
    FROM clean_bids a JOIN clean_bids b ON b.auction_id = a.auction_id AND b.price = a.price + 0.01
    WHERE a.bidder <> b.bidder
)
SELECT auction_id, min(low) AS first_price, max(high) AS last_price, count(*) + 1 AS count_bids,
       arg_min(bidder, low) AS opener, arg_min(rival, low) AS responder, arg_max(rival, low) AS last_bidder,
       date_sub('second', min(list_min(times)), max(list_max(times))) AS duration_seconds
FROM (SELECT *, low * 100 - row_number() OVER (PARTITION BY auction_id, pair ORDER BY low) AS run FROM steps)
GROUP BY auction_id, pair, run
HAVING count(*) + 1 >= 10
