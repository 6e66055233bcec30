-- uses: archive_records, archive_read_bids, archived_auctions
WITH accepted AS (
    SELECT object_key FROM archive_read_bids UNION ALL SELECT object_key FROM archived_auctions
), known AS (
    SELECT object_key, if(starts_with(object_key, 'auctions/'), 'auction', 'bids') AS kind,
           (SELECT count(*) FROM accepted a WHERE a.object_key = o.object_key) AS valid_records,
           (SELECT count(*) FROM archive_records r WHERE r.object_key = o.object_key) AS records,
           count(*) OVER (PARTITION BY regexp_replace(object_key, '^[^/]*', '')) = 2 AS has_partner
    FROM archive_objects o
    WHERE regexp_matches(object_key, '^(bid_history|auctions)/')
)
SELECT object_key, coalesce(kind, 'other') AS kind, valid_records, records - valid_records AS bad_records,
       has_partner
FROM archive_objects LEFT JOIN known USING (object_key)
