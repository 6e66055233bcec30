-- uses: clean_auctions, bid_csv_export
SELECT nullif(a.auction_id, '') AS auction_id,
       nullif(item_id, '') AS item_id, nullif(item_name, '') AS item_name,
       nullif(auction_link, '') AS auction_link, nullif(winner, '') AS winner, win_price,
       actual_price, nullif(voucher, '') AS voucher, bidomatic_on,
       count(price) AS count_bids, count(DISTINCT bidder) AS count_bidders,
       sum(price)::DECIMAL(22, 2) AS sum_price, max(retrieval_time) AS last_retrieval_time
FROM clean_auctions a LEFT JOIN bid_csv_export b ON a.auction_id = coalesce(b.auction_id, '')
GROUP BY ALL
