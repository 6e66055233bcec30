-- uses: listing_cards
SELECT collector_id, cycle_no, card_pos, url || href AS auction_link, current_price, seconds_remaining
FROM listing_cards
WHERE href IS NOT NULL AND current_price IS NOT NULL AND seconds_remaining IS NOT NULL
  AND (current_price BETWEEN 0.01 AND 0.04 OR seconds_remaining BETWEEN 20 AND 600)
