task_text IN ('COMMAND - Ticket not Goods Issued', 'JWS/APEX - Ticket not Goods Issued')
AND unit IN ('TON', 'TO', 'YD3')
