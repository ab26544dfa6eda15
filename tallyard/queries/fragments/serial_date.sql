DATE '1899-12-30' + CAST(floor({{usable :value}}) AS INTEGER)
