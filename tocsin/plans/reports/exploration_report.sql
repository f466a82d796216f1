WITH docs AS (SELECT *, {{toll}} AS toll FROM incident_docs),
figures AS (
    SELECT 'by_year' AS section, iyear::VARCHAR AS label, count(*) AS value, iyear::BIGINT AS place
    FROM docs GROUP BY iyear
    UNION ALL SELECT 'by_month', imonth::VARCHAR, count(*), imonth FROM docs GROUP BY imonth
    UNION ALL SELECT 'top_countries', country_txt, count(*), -count(*) FROM docs GROUP BY 2
    UNION ALL SELECT 'attack_share', attacktype1_txt, count(*), -count(*) FROM docs GROUP BY 2
    UNION ALL SELECT 'region_casualties', region_txt, sum(toll), -sum(toll) FROM docs GROUP BY 2
    UNION ALL SELECT 'deadliest_types', attacktype1_txt, sum(toll), -sum(toll) FROM docs GROUP BY 2
    UNION ALL
    SELECT 'overview',
           unnest(['records', 'min_year', 'max_year', 'countries', 'regions', 'attack_types']),
           unnest([count(*), min(iyear), max(iyear), count(DISTINCT country_txt),
                   count(DISTINCT region_txt), count(DISTINCT attacktype1_txt)]),
           unnest(range(6))
    FROM docs HAVING count(*) > 0
),
listed AS (
    SELECT section, label,
           row_number() OVER (PARTITION BY section ORDER BY place, label)::INT AS position,
           value::BIGINT AS value
    FROM figures
    WHERE label IS NOT NULL
    QUALIFY position <= CASE section WHEN 'top_countries' THEN 10 WHEN 'attack_share' THEN 8
                                     WHEN 'deadliest_types' THEN 5 ELSE position END
)
SELECT *,
       CASE WHEN section = 'attack_share'
            THEN ((2000 * value) // sum(value) OVER (PARTITION BY section) + 1) // 2 / 10
       END AS pct
FROM listed
