SELECT file_id, record_no, files.report_month,
       texts.* EXCLUDE (file_id, record_no) REPLACE (
           {{wording work_item_text}} AS work_item_text,
           {{whole_number id}} AS id,
           {{date_field start_date}} AS start_date,
           {{decimal_number delivery_quantity}} AS delivery_quantity,
           {{date_field ticket_date}} AS ticket_date,
           {{date_field end_date}} AS end_date)
FROM {{csv_texts}} AS texts
LEFT JOIN extract_files AS files USING (file_id)
