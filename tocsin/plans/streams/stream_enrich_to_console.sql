WITH {{messages}}
SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
       "timestamp", casualties, severity_level
FROM messages
