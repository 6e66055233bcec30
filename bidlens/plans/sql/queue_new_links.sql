-- uses: discover_links, in_flight_links
SELECT collector_id, auction_link, min(cycle_no) AS cycle_no,
       (row_number() OVER (PARTITION BY collector_id ORDER BY min((cycle_no, card_pos))))::INTEGER
           AS queue_position
FROM discover_links ANTI JOIN in_flight_links USING (collector_id, auction_link)
GROUP BY collector_id, auction_link
