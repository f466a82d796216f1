WITH {{messages}},
latest AS (
    SELECT * FROM messages
    WHERE eventid <> ''
    QUALIFY msg_seq = max(msg_seq) OVER (PARTITION BY eventid)
)
SELECT region_txt, count(*) AS incidents, sum(toll)::BIGINT AS casualties
FROM latest
WHERE region_txt IS NOT NULL
GROUP BY region_txt
