date_diff('second', TIMESTAMP '1899-12-30', CASE
    WHEN regexp_full_match(trim(:value, ' '), '\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?|\d\d?/\d\d?/\d{4}')
    THEN try_strptime(trim(:value, ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M:%S', '%m/%d/%Y']) END) / 86400
