WITH raw AS (SELECT * FROM csv_rows), {{vetted_records}}
SELECT row_id, eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound
FROM vetted
WHERE accepted
