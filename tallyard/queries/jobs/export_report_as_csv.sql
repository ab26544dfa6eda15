SELECT * FROM {{export_report}}
