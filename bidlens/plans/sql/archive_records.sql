-- Every record of every object as a list of fields, empty fields as null. Quoting must be intact.
WITH records AS (
    SELECT object_key, last_modified, generate_subscripts(found, 1) AS record_no, unnest(found) AS record
    FROM (SELECT *, regexp_extract_all(csv_text, '((?:"[^"]*"|[^"\n])*?)(?:\r?\n|$)', 1) AS found
          FROM archive_objects)
)
SELECT * EXCLUDE (record),
       [nullif(if(field LIKE '"%', field[2:-2].replace('""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*"|[^",])*)', 1)] AS f
FROM records
WHERE record <> ''
