SELECT * FROM {{inventory_unit_totals}}
