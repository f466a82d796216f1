WITH named AS (
    SELECT *, count(attacktype1_txt) OVER (PARTITION BY gname, attacktype1_txt) AS of_type
    FROM incident_docs
    WHERE lower(trim(gname, ' ')) NOT IN ('', 'unknown')
)
SELECT gname, count(*) AS incidents, sum({{toll}})::BIGINT AS casualties,
       min(iyear) FILTER (iyear BETWEEN 1900 AND 2100) AS first_year,
       max(iyear) FILTER (iyear BETWEEN 1900 AND 2100) AS last_year,
       count(DISTINCT country_txt) AS countries,
       first(attacktype1_txt ORDER BY of_type DESC, attacktype1_txt) AS main_attack_type,
       avg(success::INT) AS success_rate
FROM named
GROUP BY gname
