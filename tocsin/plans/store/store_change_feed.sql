WITH {{typed_requests}},
paired AS (
    SELECT eventid, request_seq, to_json(d) AS stored, to_json(r) AS requested,
           unnest(['iyear', 'imonth', 'iday', 'nkill', 'nwound', 'country_txt', 'region_txt',
                   'provstate', 'city', 'attacktype1_txt', 'targtype1_txt', 'gname',
                   'weaptype1_txt']) AS field
    FROM incident_docs d JOIN winning_requests r USING (eventid)
)
SELECT eventid, field, stored ->> field AS old_value, requested ->> field AS new_value, request_seq
FROM paired
WHERE old_value IS DISTINCT FROM new_value
