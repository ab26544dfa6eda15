SELECT file_id, record_no,
       {{serial_timestamp start_date}} AS start_ts,
       {{serial_timestamp ticket_date}} AS ticket_ts,
       {{serial_timestamp end_date}} AS end_ts
FROM {{scan_incidents}}
