WITH {{export_records}}, {{vetted_records}}
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
       '2024-04-01T00:00:00.000000' AS "timestamp"
FROM vetted
WHERE accepted
