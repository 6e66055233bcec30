-- uses: capture_bids, snapshot_states, auction_keys, cohort_features, clean_auctions
WITH bids AS (
    SELECT * FROM capture_bids
    QUALIFY row_number() OVER (
        PARTITION BY auction_id, price
        ORDER BY seconds_remaining IS NULL, retrieval_time, bidder NULLS LAST) = 1
), standings AS (
    SELECT auction_id, max(price) AS current_price, arg_max_null(bidder, price) AS leader,
           count(DISTINCT bidder) AS count_bidders,
           count(DISTINCT bidder) FILTER (bidder IN (SELECT bidder FROM cohort_features)) AS count_regulars
    FROM bids GROUP BY auction_id
), watched AS (
    SELECT auction_id, min(item_id) AS item_id, bool_or(phase = 'ended') AS is_closed
    FROM snapshot_states JOIN auction_keys USING (auction_link) GROUP BY auction_id
)
SELECT w.auction_id, w.item_id, current_price, leader, count_bidders, count_regulars, is_closed,
       count(past.auction_id) AS past_auctions, avg((win_price > current_price)::INTEGER) AS share_went_higher
FROM standings s JOIN watched w ON w.auction_id = s.auction_id
LEFT JOIN clean_auctions past
    ON past.item_id = w.item_id AND past.auction_id != w.auction_id AND winner != 'No Winner'
GROUP BY ALL
