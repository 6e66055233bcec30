SELECT * FROM auction
QUALIFY row_number() OVER (
    PARTITION BY auction_id
    ORDER BY (item_name IS NULL)::INT + (winner IS NULL)::INT + (voucher IS NULL)::INT
                 + (bidomatic_on IS NULL)::INT,
             win_price DESC, item_id, item_name NULLS LAST, auction_link, winner NULLS LAST,
             actual_price, voucher NULLS LAST, bidomatic_on NULLS LAST) = 1
