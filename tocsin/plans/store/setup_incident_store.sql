SELECT unnest(fields) AS field, data_type, (SELECT count(*) FROM incident_docs) AS rows_before,
       0::BIGINT AS rows_after
FROM (VALUES
    ('string', ['eventid', 'country_txt', 'region_txt', 'provstate', 'city', 'attacktype1_txt',
                'targtype1_txt', 'gname', 'weaptype1_txt', 'summary', 'severity_level']),
    ('int', ['iyear', 'imonth', 'iday', 'nkill', 'nwound']),
    ('bigint', ['casualties']),
    ('timestamp', ['timestamp', 'processed_timestamp']),
    ('struct<lat:double,lon:double>', ['location']),
    ('boolean', ['success', 'suicide', 'extended'])
) declared (data_type, fields)
