SELECT auction_id, 'bid_history/' || stem || '.csv' AS bids_key, 'auctions/' || stem || '.csv' AS auction_key,
       count(stem) OVER (PARTITION BY stem) > 1 AS collides
FROM (SELECT DISTINCT auction_id,
             reverse(try_cast(regexp_extract(auction_id, '^[0-9]+$') AS HUGEINT)::VARCHAR)::HUGEINT
                 AS stem
      FROM auction)
