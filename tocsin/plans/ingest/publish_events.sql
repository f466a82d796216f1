SELECT eventid AS message_key, to_json(record)::VARCHAR AS value, record.*
FROM (
    SELECT eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill, nwound,
           '2024-04-01T00:00:00.000000' AS "timestamp"
    FROM incident_docs
) record
