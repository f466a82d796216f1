WITH dated AS (
    SELECT * FROM incident_docs WHERE country_txt IS NOT NULL AND iyear BETWEEN 1900 AND 2100
),
years AS (
    SELECT country_txt, unnest(generate_series(min(iyear), max(iyear)))::INT AS iyear
    FROM dated
    GROUP BY country_txt
),
totals AS (
    SELECT country_txt, iyear, count(eventid) AS incidents, sum({{toll}})::BIGINT AS casualties
    FROM years LEFT JOIN dated USING (country_txt, iyear)
    GROUP BY ALL
)
SELECT *, incidents - lag(incidents) OVER in_time AS yearly_change,
       (sum(incidents) OVER in_time)::BIGINT AS running_total,
       rank() OVER (PARTITION BY iyear ORDER BY incidents DESC)::INT AS year_rank
FROM totals
WINDOW in_time AS (PARTITION BY country_txt ORDER BY iyear)
