WITH split AS {{csv_fields}}
SELECT data.*, head.fields AS header,
       CASE WHEN head.fields IS NULL THEN 'no_header'
            WHEN data.record_text = '' THEN 'blank'
            WHEN data.fields IS NULL THEN 'bad_quoting'
            WHEN len(data.fields) <> len(head.fields) THEN 'field_count' END AS rejection
FROM split AS data
LEFT JOIN (FROM split WHERE record_no = 1) AS head USING (file_id)
WHERE data.record_no > 1
