WITH checked AS (
    SELECT file_id, record_no,
           unnest(['id', 'delivery_quantity', 'start_date', 'ticket_date', 'end_date']) AS column_name,
           unnest([t.id, t.delivery_quantity, t.start_date, t.ticket_date, t.end_date]) AS raw_value,
           unnest([s.id, s.delivery_quantity, s.start_date, s.ticket_date, s.end_date]) AS parsed
    FROM {{csv_texts}} AS t JOIN {{scan_incidents}} AS s USING (file_id, record_no)
)
SELECT file_id, record_no, '*' AS column_name, rejection AS reason, record_text AS raw_value
FROM {{csv_records}} WHERE rejection IS NOT NULL
UNION ALL
SELECT file_id, record_no, column_name, 'bad_value', raw_value
FROM checked WHERE raw_value IS NOT NULL AND parsed IS NULL
