payloads AS (
    SELECT *, decode(value) AS payload,
           CASE WHEN try(json_type(decode(value))) = 'OBJECT' THEN decode(value)::JSON END AS body
    FROM topic_messages
),
parsed AS (
    SELECT *, json_extract(body, ['iyear', 'imonth', 'iday', 'nkill', 'nwound']) AS held,
           [CASE WHEN regexp_full_match(v::VARCHAR, '-?[0-9]+') THEN try_cast(v::VARCHAR AS INT) END
            FOR v IN held] AS ints
    FROM payloads
),
messages AS (
    SELECT *, body ->> 'eventid' AS eventid, ints[1] AS iyear, ints[2] AS imonth, ints[3] AS iday,
           body ->> 'country_txt' AS country_txt, body ->> 'region_txt' AS region_txt,
           body ->> 'attacktype1_txt' AS attacktype1_txt, ints[4] AS nkill, ints[5] AS nwound,
           body ->> 'timestamp' AS "timestamp",
           nkill::BIGINT + nwound AS casualties, {{toll}} AS toll, {{severity}} AS severity_level
    FROM parsed
)
