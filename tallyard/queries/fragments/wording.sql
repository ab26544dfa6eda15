trim(regexp_replace(regexp_replace(lower(:value), '[a-z0-9]*[0-9][a-z0-9]*', ' ', 'g'), '[^a-z]+', ' ', 'g'))
