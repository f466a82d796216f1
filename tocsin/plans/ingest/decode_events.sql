WITH {{messages}}
SELECT msg_seq, eventid, iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill,
       nwound, "timestamp",
       CASE WHEN body IS NULL THEN coalesce(regexp_matches(payload, '\S'), false)
            ELSE len([v FOR v IN held IF v::VARCHAR <> 'null']) > list_count(ints)
       END AS is_corrupt
FROM messages
