read_requests AS (
    SELECT *,
           [CASE WHEN regexp_full_match(v, ' *[+-]?[0-9]+ *') THEN try_cast(v AS INT) END
            FOR v IN [iyear, imonth, iday, nkill, nwound]] AS ints,
           {{time_format}} AS format_name, {{instant}} AS instant,
           {{point}} AS point, {{flags}} AS flags
    FROM (SELECT DISTINCT * FROM index_requests)
),
typed_requests AS (
    SELECT * REPLACE (
        ints[1] AS iyear, ints[2] AS imonth, ints[3] AS iday, ints[4] AS nkill, ints[5] AS nwound,
        instant AS "timestamp", flags[1] AS success, flags[2] AS suicide, flags[3] AS extended)
    FROM read_requests
),
winning_requests AS (
    SELECT * FROM typed_requests
    WHERE eventid <> ''
    QUALIFY request_seq = max(request_seq) OVER (PARTITION BY eventid)
)
