WITH {{messages}},
stated AS (
    SELECT *, to_json(row(iyear, imonth, iday, country_txt, region_txt, attacktype1_txt, nkill,
                          nwound))::VARCHAR AS facts
    FROM messages
    WHERE eventid <> ''
),
openers AS (
    SELECT *, row_number() OVER in_order AS place, count(*) OVER (PARTITION BY eventid) AS total
    FROM stated
    WINDOW in_order AS (PARTITION BY eventid ORDER BY msg_seq)
    QUALIFY facts IS DISTINCT FROM lag(facts) OVER in_order
)
SELECT eventid, row_number() OVER in_order AS version_no, iyear, imonth, iday, country_txt,
       region_txt, attacktype1_txt, nkill, nwound,
       msg_seq AS from_seq, lead(msg_seq) OVER in_order AS to_seq,
       timezone('UTC', broker_ts) AS valid_from,
       timezone('UTC', lead(broker_ts) OVER in_order) AS valid_to,
       coalesce(lead(place) OVER in_order, total + 1) - place AS messages
FROM openers
WINDOW in_order AS (PARTITION BY eventid ORDER BY msg_seq)
