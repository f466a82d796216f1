WITH {{typed_requests}}
SELECT request_seq, eventid, iyear, imonth, iday, country_txt, region_txt, provstate, city,
       attacktype1_txt, targtype1_txt, gname, weaptype1_txt, nkill, nwound,
       nkill::BIGINT + nwound AS casualties, "timestamp", point[1] AS lat, point[2] AS lon,
       summary, success, suicide, extended
FROM typed_requests
