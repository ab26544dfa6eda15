nullif(fields[list_position(header, ':value')], '')
