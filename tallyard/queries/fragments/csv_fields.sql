-- Every record with its unquoted fields, which are null if it is badly quoted.
SELECT file_id, record_no, record_text,
       CASE WHEN regexp_full_match(',' || body, '(,("([^"]|"")*"|[^",]*))+') THEN [
           CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
           FOR field IN regexp_extract_all(',' || body, ',("(?:[^"]|"")*"|[^",]*)', 1)
       ] END AS fields
FROM (
    SELECT *, CASE WHEN record_no = 1 THEN regexp_replace(record_text, '^\x{FEFF}', '')
                   ELSE record_text END AS body
    FROM extract_records
)
