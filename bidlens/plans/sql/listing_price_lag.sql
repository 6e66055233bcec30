-- uses: listing_cards, clean_bids
SELECT collector_id, cycle_no, card_pos, auction_id, c.retrieval_time, current_price,
       coalesce(max(price) FILTER (b.retrieval_time <= c.retrieval_time), 0)::DECIMAL(12, 2) AS captured_price,
       ((current_price - captured_price) * 100)::BIGINT AS bids_behind
FROM listing_cards c
JOIN clean_bids b
  ON auction_id = nullif(regexp_extract(url || href, '^[^-]*-([0-9]+)[^-]{2}-[^-]+-', 1), '')
WHERE current_price IS NOT NULL
GROUP BY collector_id, cycle_no, card_pos, auction_id, c.retrieval_time, current_price
