WITH winners AS (
    SELECT file_id, file_name FROM extract_files
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, file_id DESC) = 1
)
SELECT file_id, record_no, file_name, scanned.* EXCLUDE (file_id, record_no)
FROM {{scan_incidents}} AS scanned JOIN winners USING (file_id)
