lower(trim(regexp_replace(:value, '[\s\p{Z}\x0B\x1C-\x1F\x85\x{200B}-\x{200D}\x{FEFF}]+', ' ', 'g'), ' '))
