coerced AS (
    SELECT *,
           [CASE WHEN coalesce(v, '') = '' THEN 0
                 ELSE try_cast(regexp_extract(v, '^[\s\v]*([+-]?[0-9]+)[\s\v]*$', 1) AS INT) END
            FOR v IN [iyear, imonth, iday]] AS parts,
           [CASE WHEN regexp_full_match(v, '[0-9]+') THEN try_cast(v AS INT) ELSE 0 END
            FOR v IN [nkill, nwound]] AS counts
    FROM raw
),
vetted AS (
    SELECT * REPLACE (
               coalesce(eventid, '') AS eventid, parts[1] AS iyear, parts[2] AS imonth,
               parts[3] AS iday, coalesce(country_txt, '') AS country_txt,
               coalesce(region_txt, '') AS region_txt,
               coalesce(attacktype1_txt, '') AS attacktype1_txt,
               counts[1] AS nkill, counts[2] AS nwound),
           list_count(parts) = 3 AS accepted
    FROM coerced
)
