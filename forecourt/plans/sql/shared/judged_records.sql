-- Each delivered record with its fields, and what becomes of it.
WITH split_up AS (
    SELECT *, [nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')
               FOR field IN regexp_extract_all(csv_text || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1)] AS fields
    FROM (SELECT DISTINCT * FROM listing_records)),
checked AS (
    SELECT *, CASE WHEN regexp_full_match(fields[8], '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{4}')
                   THEN try_strptime(fields[8], '%d-%b-%Y')::DATE END AS registered,
           try_cast(fields[1] AS BIGINT) AS listing_id,
           CASE WHEN fields[1] = 'listing_id' THEN 'header'
                WHEN csv_text IS NULL OR len(fields) <> 30
                     OR NOT regexp_full_match(csv_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)*') THEN 'malformed'
                WHEN NOT regexp_full_match(coalesce(fields[1], ''), '[0-9]{1,18}') THEN 'bad_key'
                WHEN list_bool_or([NOT regexp_full_match(fields[place], '-?[0-9]+(\.[0-9]+)?')
                                   FOR place IN [6, 12, 13, 15, 16, 17, 18, 19, 20, 21, 22, 23, 29, 30]])
                     THEN 'bad_number'
                WHEN registered IS NULL THEN 'bad_date' END AS fault
    FROM split_up)
SELECT *, coalesce(fault, if(row_number() OVER (
           PARTITION BY fault, listing_id ORDER BY exported_at DESC, record_id DESC) = 1, 'loaded', 'superseded')
       ) AS status
FROM checked
