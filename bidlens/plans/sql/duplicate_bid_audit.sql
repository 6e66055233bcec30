SELECT auction_id, sum(copies)::BIGINT AS raw_rows, count(*) AS distinct_prices,
       sum(copies - 1)::BIGINT AS removed_rows, sum(copies - variants)::BIGINT AS identical_repeats,
       count(*) FILTER (bidders > 1) AS bidder_conflicts, count(*) FILTER (locks > 1) AS lock_conflicts,
       max(spread) AS max_spread_seconds
FROM (SELECT auction_id, price, count(*) AS copies, count(DISTINCT b) AS variants,
             count(DISTINCT bidder) AS bidders, count(DISTINCT lock_state) AS locks,
             date_sub('second', min(retrieval_time), max(retrieval_time)) AS spread
      FROM bid_history b GROUP BY ALL)
GROUP BY auction_id
