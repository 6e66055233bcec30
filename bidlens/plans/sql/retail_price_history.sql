-- uses: sales
WITH marked AS (
    SELECT *, actual_price IS DISTINCT FROM
                  lag(actual_price) OVER (PARTITION BY item_id, voucher ORDER BY closed_at, auction_id)
              AS repriced
    FROM sales
), numbered AS (
    SELECT *, (sum(repriced::INT) OVER (PARTITION BY item_id, voucher ORDER BY closed_at, auction_id))
                  ::INTEGER AS version_no
    FROM marked
)
SELECT item_id, voucher, version_no, actual_price, min(closed_at) AS valid_from,
       lead(min(closed_at)) OVER versions AS valid_to,
       lead(version_no) OVER versions IS NULL AS is_current,
       count(*) AS count_auctions
FROM numbered
GROUP BY item_id, voucher, version_no, actual_price
WINDOW versions AS (PARTITION BY item_id, voucher ORDER BY version_no)
