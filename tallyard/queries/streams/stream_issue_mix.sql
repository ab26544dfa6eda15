SELECT * FROM {{issue_mix}}
