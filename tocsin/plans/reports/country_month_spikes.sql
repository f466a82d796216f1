WITH months AS (
    SELECT country_txt, make_date(iyear, imonth, 1) AS month_start, count(*) AS incidents
    FROM incident_docs
    WHERE country_txt IS NOT NULL AND iyear BETWEEN 1900 AND 2100 AND imonth BETWEEN 1 AND 12
    GROUP BY ALL
)
SELECT m.country_txt, m.month_start, m.incidents,
       coalesce(sum(p.incidents), 0)::BIGINT AS prior_total
FROM months m
LEFT JOIN months p
    ON p.country_txt = m.country_txt
   AND date_diff('month', p.month_start, m.month_start) BETWEEN 1 AND 12
WHERE m.incidents >= 5
GROUP BY m.country_txt, m.month_start, m.incidents
HAVING 4 * m.incidents >= prior_total
