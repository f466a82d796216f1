export_lines AS (
    SELECT file_path, unnest(found) AS line, generate_subscripts(found, 1) AS line_no
    FROM (
        SELECT file_path, regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+') AS found
        FROM csv_files
        WHERE regexp_matches(file_path, '(^|/)incidents\.csv$')
    )
),
export_cells AS (
    SELECT file_path, line_no,
           [nullif(CASE WHEN c[1] = '"' THEN replace(c[2:-2], '""', '"') ELSE c END, '')
            FOR c IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)] AS cells
    FROM export_lines
),
export_fields AS (
    SELECT file_path, r.line_no,
           [r.cells[list_position(h.cells, name)] FOR name IN [
               'eventid', 'iyear', 'imonth', 'iday', 'country_txt', 'region_txt', 'provstate',
               'city', 'attacktype1_txt', 'targtype1_txt', 'gname', 'weaptype1_txt', 'nkill',
               'nwound', 'latitude', 'longitude', 'summary', 'success', 'suicide', 'extended']] AS f
    FROM export_cells r JOIN export_cells h USING (file_path)
    WHERE h.line_no = 1 AND r.line_no > 1
),
raw AS (
    SELECT file_path, line_no, f[1] AS eventid, f[2] AS iyear, f[3] AS imonth, f[4] AS iday,
           f[5] AS country_txt, f[6] AS region_txt, f[7] AS provstate, f[8] AS city,
           f[9] AS attacktype1_txt, f[10] AS targtype1_txt, f[11] AS gname, f[12] AS weaptype1_txt,
           f[13] AS nkill, f[14] AS nwound, f[15] AS latitude, f[16] AS longitude, f[17] AS summary,
           f[18] AS success, f[19] AS suicide, f[20] AS extended
    FROM export_fields
)
