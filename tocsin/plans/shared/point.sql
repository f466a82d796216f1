CASE WHEN regexp_full_match(location, ' *[+-]?\d+(\.\d+)? *, *[+-]?\d+(\.\d+)? *')
          AND abs(try_cast(split_part(location, ',', 1) AS DOUBLE)) <= 90
          AND abs(try_cast(split_part(location, ',', 2) AS DOUBLE)) <= 180
     THEN try_cast(string_split(location, ',') AS DOUBLE[])
END
