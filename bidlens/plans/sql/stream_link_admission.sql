-- uses: admissions
SELECT event_seq, collector_id, auction_link, cycle_no, ts,
       (row_number() OVER (PARTITION BY collector_id, auction_link ORDER BY event_seq))::INTEGER
           AS admission_no
FROM admissions
