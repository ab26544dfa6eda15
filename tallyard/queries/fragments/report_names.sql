SELECT unnest(['Resumen', 'APEX', 'COMMAND', 'Billing Coordinators', 'Plants', 'Issues', 'Inventory'])
    AS table_name
