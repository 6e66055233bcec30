-- uses: archive_records
SELECT object_key, f[1] AS auction_id, try_cast(f[2] AS INTEGER) AS bid_number, f[3] AS bidder,
       try_cast(f[4] AS DECIMAL(12, 2)) AS price, f[5] AS bid_method,
       try_cast(f[6] AS INTEGER) AS seconds_remaining,
       try_strptime(f[7], '%Y-%m-%d %H:%M:%S') AS retrieval_time, lower(f[8]) = 'true' AS lock_state
FROM archive_records
WHERE starts_with(object_key, 'bid_history/') AND len(f) = 8 AND f[1] ~ '[0-9]+'
  AND f[2] ~ '[0-9]+' AND bid_number IS NOT NULL
  AND f[4] ~ '[0-9]+(\.[0-9]{1,2})?' AND price IS NOT NULL
  AND (f[6] IS NULL OR (f[6] ~ '[0-9]+' AND seconds_remaining IS NOT NULL))
  AND strftime(retrieval_time, '%Y-%m-%d %H:%M:%S') = f[7] AND lower(f[8]) IN ('true', 'false')
