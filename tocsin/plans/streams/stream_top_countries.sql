WITH {{messages}},
sightings AS (
    SELECT time_bucket(INTERVAL 15 MINUTES, timezone('UTC', broker_ts))
               - to_minutes(unnest([0, 15, 30, 45])) AS window_start,
           country_txt, eventid
    FROM messages
    WHERE eventid <> '' AND country_txt IS NOT NULL
),
counts AS (
    SELECT window_start, country_txt, count(DISTINCT eventid) AS incidents
    FROM sightings
    GROUP BY ALL
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY incidents DESC, country_txt)::INT
           AS position,
       country_txt, incidents
FROM counts
QUALIFY position <= 10
