WITH {{messages}},
attempts AS (
    SELECT *, msg_seq < max(msg_seq) OVER (PARTITION BY eventid) AS superseded,
           len([v FOR v IN held IF v::VARCHAR <> 'null']) AS given,
           [try_cast(regexp_extract(v ->> '$', '^ *([+-]?[0-9]+)(\.0+)? *$', 1) AS INT)
            FOR v IN held] AS numbers
    FROM messages
    WHERE eventid <> ''
)
SELECT msg_seq, eventid, numbers[1] AS iyear, numbers[2] AS imonth, numbers[3] AS iday, country_txt,
       region_txt, attacktype1_txt, numbers[4] AS nkill, numbers[5] AS nwound, "timestamp",
       superseded
FROM attempts
WHERE list_count(ints) < given AND list_count(numbers) = given
