-- The values on each auction page. Patterns stand in for an HTML parser, so they cover the markup
-- that the site uses rather than all that a browser accepts.
WITH pages AS (
    SELECT DISTINCT capture_id, auction_link, snapshot_seq,
           regexp_replace(html, '(?s)<script.*?</script>|<!--.*?-->', '', 'g') AS body
    FROM auction_pages
), marks(part, pattern) AS (
    VALUES ('won_price', 'class="(?:[^"]* )?won_price(?: [^"]*)?">(.*?)</span>'),
           ('winner', 'class="won_username">(.*?)</span>'),
           ('retail', 'class="price-breakdown">.*?class="float-right">(.*?)</span>'),
           ('voucher', 'class="tooltip-bottom voucher-on">(.*?)</div>'),
           ('bidomatic', 'class="tooltip-bottom bidomatic-on">()'),
           ('timer', '<p class="[^"]*time large-timer[^"]*">(.*?)</p>'),
           ('table', 'id="bid-history"()'),
           ('lock', '<div[^>]*(?:locked big[^>]*display: block;|display: block;[^>]*locked big)()')
), table_rows AS (
    SELECT * EXCLUDE (found), generate_subscripts(found, 1) - 1 AS row_pos,
           regexp_split_to_array(unnest(found), '<td[^>]*>')[3:5] AS cells
    FROM (SELECT *, regexp_split_to_array(
                        regexp_extract(body, '(?s)id="bid-history"(.*?)</table>', 1), '<tr[^>]*>')[2:9] AS found
          FROM pages)
), raw AS (
    SELECT capture_id, auction_link, snapshot_seq, NULL AS row_pos, part,
           regexp_extract(body, '(?s)' || pattern, 1) AS markup
    FROM pages JOIN marks ON regexp_matches(body, '(?s)' || pattern)
    UNION ALL
    SELECT capture_id, auction_link, snapshot_seq, row_pos,
           unnest(['bidder', 'price', 'method']), unnest(cells)
    FROM table_rows WHERE len(cells) = 3
), decoded AS (
    SELECT * EXCLUDE (markup),
           regexp_replace(markup, '<[^>]*>', '', 'g').replace('&nbsp;', chr(160)).replace('&lt;', '<')
               .replace('&gt;', '>').replace('&quot;', '"').replace('&amp;', '&') AS shown
    FROM raw
)
SELECT *, trim(shown, E' \t\r\n' || chr(160)) AS trimmed,
       try_cast(regexp_extract(replace(trimmed[2:], ',', ''), '^[0-9]+(\.[0-9]{1,2}0*)?$') AS DECIMAL(12, 2))
           AS money
FROM decoded
