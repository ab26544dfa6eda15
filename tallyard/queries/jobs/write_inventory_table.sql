SELECT * FROM {{inventory_report}}
