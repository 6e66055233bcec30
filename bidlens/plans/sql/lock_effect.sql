-- uses: clean_bids
WITH sides AS (
    SELECT auction_id, price_when_locked,
           count(*) FILTER (price < price_when_locked) AS bids_before,
           count(*) FILTER (price >= price_when_locked) AS bids_after,
           count(DISTINCT bidder) FILTER (price < price_when_locked) AS bidders_before,
           count(DISTINCT bidder) FILTER (price >= price_when_locked) AS bidders_after,
           count(DISTINCT bidder) AS everyone
    FROM (SELECT *, min(price) FILTER (lock_state) OVER (PARTITION BY auction_id) AS price_when_locked
          FROM clean_bids)
    WHERE price_when_locked IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (everyone),
       bidders_before + bidders_after - everyone AS bidders_stayed,
       everyone - bidders_before AS bidders_new
FROM sides
