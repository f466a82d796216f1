WITH dated AS (
    SELECT eventid, region_txt, make_date(iyear, imonth, 1) AS month_start
    FROM incident_docs
    WHERE region_txt IS NOT NULL AND iyear BETWEEN 1900 AND 2100 AND imonth BETWEEN 1 AND 12
),
months AS (
    SELECT region_txt,
           unnest((SELECT generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)
                   FROM dated))::DATE AS month_start
    FROM (SELECT DISTINCT region_txt FROM dated)
),
totals AS (
    SELECT region_txt, month_start, count(eventid) AS incidents
    FROM months LEFT JOIN dated USING (region_txt, month_start)
    GROUP BY ALL
)
SELECT *,
       CASE WHEN row_number() OVER in_time >= 12
            THEN avg(incidents) OVER (in_time ROWS 11 PRECEDING) END AS moving_avg,
       lag(incidents, 12) OVER in_time AS year_before
FROM totals
WINDOW in_time AS (PARTITION BY region_txt ORDER BY month_start)
