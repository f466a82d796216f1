WITH raw AS (SELECT *, latitude || ',' || longitude AS location FROM csv_rows), {{vetted_records}},
latest AS (
    SELECT *, {{point}} AS point, {{flags}} AS flags
    FROM vetted
    WHERE accepted AND eventid <> ''
    QUALIFY row_id = max(row_id) OVER (PARTITION BY eventid)
)
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, coalesce(provstate, '') AS provstate,
       coalesce(city, '') AS city, attacktype1_txt, coalesce(targtype1_txt, '') AS targtype1_txt,
       coalesce(gname, '') AS gname, coalesce(weaptype1_txt, '') AS weaptype1_txt, nkill, nwound,
       point[1] AS lat, point[2] AS lon, coalesce(summary, '') AS summary,
       flags[1] AS success, flags[2] AS suicide, flags[3] AS extended
FROM latest
