CASE WHEN regexp_full_match(:value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
          AND abs(TRY_CAST(trim(:value, ' ') AS DOUBLE)) < 1e15
     THEN TRY_CAST(trim(:value, ' ') AS DOUBLE) END
