-- Patterns stand in for an HTML parser, so they cover the markup that the site uses rather than
-- all that a browser accepts.
WITH pages AS (
    SELECT DISTINCT * EXCLUDE (html),
           [card FOR card IN split(regexp_replace(html, '(?s)<script.*?</script>|<!--.*?-->', '', 'g'),
                                   '<div class="auction-item-wrapper ')[2:] IF card LIKE 'normal%'] AS cards
    FROM listing_pages
), texts AS (
    SELECT *, regexp_extract_all(card, '<a href="([^"]*)"', 1)[1] AS target,
           replace(regexp_extract(card, '(?s)<h3>\s*(.*?)\s*</h3>', 1)[2:], ',', '') AS amount,
           regexp_extract(card, '(?s)<h2 class="time bold[^"]*">\s*(.*?)\s*</h2>', 1) AS clock
    FROM (SELECT * EXCLUDE (cards), generate_subscripts(cards, 1) - 1 AS place, unnest(cards) AS card FROM pages)
)
SELECT collector_id, cycle_no, place::INTEGER AS card_pos, url, retrieval_time,
       target.replace('&quot;', '"').replace('&amp;', '&') AS href,
       try_cast(regexp_extract(amount, '^[0-9]+(\.[0-9]{1,2}0*)?$') AS DECIMAL(12, 2)) AS current_price,
       CASE WHEN clock ~ '[0-9]+:[0-9]+:[0-9]+'
            THEN try_cast(list_dot_product(split(clock, ':')::DOUBLE[], [3600, 60, 1]) AS INTEGER) END
           AS seconds_remaining
FROM texts
