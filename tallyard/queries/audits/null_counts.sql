UNPIVOT (
    SELECT count(*) - count(COLUMNS(*))
    FROM (
        SELECT * REPLACE (
            CASE WHEN NOT isnan(start_date) THEN 1 END AS start_date,
            CASE WHEN NOT isnan(delivery_quantity) THEN 1 END AS delivery_quantity,
            CASE WHEN NOT isnan(ticket_date) THEN 1 END AS ticket_date,
            CASE WHEN NOT isnan(end_date) THEN 1 END AS end_date)
        FROM incidents
    )
) ON COLUMNS(*) INTO NAME column_name VALUE null_count
