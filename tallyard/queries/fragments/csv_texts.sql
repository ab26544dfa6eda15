-- The accepted records with the text of each sheet column.
SELECT file_id, record_no,
       {{csv_field Task text}} AS task_text,
       {{csv_field Sales Office}} AS sales_office,
       {{csv_field Sales Group}} AS sales_group,
       {{csv_field Sales district}} AS sales_district,
       {{csv_field Plant}} AS plant,
       {{csv_field Sold-to party}} AS sold_to_party,
       {{csv_field Name 1}} AS customer_name,
       {{csv_field Ship-to party}} AS ship_to_party,
       {{csv_field Ticket}} AS ticket,
       {{csv_field IDOC/SD Document}} AS document_no,
       {{csv_field Work item text}} AS work_item_text,
       {{csv_field ID}} AS id,
       {{csv_field Product Code}} AS product_code,
       {{csv_field Command Order No.}} AS command_order_no,
       {{csv_field Truck Type}} AS truck_type,
       {{csv_field Date}} AS start_date,
       {{csv_field Delivery quantity}} AS delivery_quantity,
       {{csv_field Base Unit of Measure}} AS unit,
       {{csv_field Ticket Date}} AS ticket_date,
       {{csv_field Actual (last) agent}} AS agent,
       {{csv_field Object Type}} AS object_type,
       {{csv_field OK - Actual End Date of Work Item}} AS end_date,
       {{csv_field Stronghold}} AS stronghold
FROM {{csv_records}}
WHERE rejection IS NULL
