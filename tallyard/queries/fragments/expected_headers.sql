-- The headers of a worklist extract with their column names.
MAP {
    'Task text': 'task_text', 'Sales Office': 'sales_office', 'Sales Group': 'sales_group',
    'Sales district': 'sales_district', 'Plant': 'plant', 'Sold-to party': 'sold_to_party',
    'Name 1': 'customer_name', 'Ship-to party': 'ship_to_party', 'Ticket': 'ticket',
    'IDOC/SD Document': 'document_no', 'Work item text': 'work_item_text', 'ID': 'id',
    'Product Code': 'product_code', 'Command Order No.': 'command_order_no',
    'Truck Type': 'truck_type', 'Date': 'start_date', 'Delivery quantity': 'delivery_quantity',
    'Base Unit of Measure': 'unit', 'Ticket Date': 'ticket_date', 'Actual (last) agent': 'agent',
    'Object Type': 'object_type', 'OK - Actual End Date of Work Item': 'end_date',
    'Stronghold': 'stronghold'
}
