SELECT auction_link, nullif(piece.auction_id, '') AS auction_id, nullif(piece.item_id, '') AS item_id,
       nullif(piece.item_name, '') AS item_name, coalesce(piece.auction_id, '') = '' AS parse_error
FROM (SELECT auction_link,
             regexp_extract(auction_link, '(?s)^[^-]*-([0-9]+)[^-]{2}-([^-]+)-(.*)$',
                            ['auction_id', 'item_id', 'item_name']) AS piece
      FROM (SELECT auction_link FROM auction_pages UNION SELECT auction_link FROM link_events))
