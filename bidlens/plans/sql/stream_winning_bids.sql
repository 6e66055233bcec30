SELECT a.auction_id, winner, win_price,
       CASE WHEN bool_or(bidder = winner) THEN 'confirmed'
            WHEN count(price) > 0 THEN 'mismatch'
            ELSE 'not_captured' END AS status,
       min(retrieval_time) AS bid_time
FROM auction a LEFT JOIN bid_history b ON b.auction_id = a.auction_id AND price = win_price
WHERE winner <> 'No Winner'
GROUP BY ALL
