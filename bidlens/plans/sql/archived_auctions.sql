-- uses: archive_records
SELECT object_key, last_modified, record_no, f[1] AS auction_id, f[2] AS item_id, f[3] AS item_name,
       f[4] AS auction_link, f[5] AS winner, try_cast(f[6] AS DECIMAL(12, 2)) AS win_price,
       try_cast(f[7] AS DECIMAL(12, 2)) AS actual_price, f[8] AS voucher, lower(f[9]) = 'true' AS bidomatic_on
FROM archive_records
WHERE starts_with(object_key, 'auctions/') AND len(f) IN (7, 9) AND f[1] ~ '[0-9]+'
  AND f[2] IS NOT NULL AND f[4] IS NOT NULL
  AND f[6] ~ '[0-9]+(\.[0-9]{1,2})?' AND win_price IS NOT NULL
  AND f[7] ~ '[0-9]+(\.[0-9]{1,2})?' AND actual_price IS NOT NULL
  AND (f[9] IS NULL OR lower(f[9]) IN ('true', 'false'))
