SELECT *, ((2000 * n) // sum(n) OVER () + 1) // 2 / 10 AS pct
FROM (
    SELECT attacktype1_txt, count(*) AS n
    FROM incident_docs
    WHERE attacktype1_txt IS NOT NULL
    GROUP BY attacktype1_txt
    ORDER BY n DESC, attacktype1_txt
    LIMIT 8
)
ORDER BY n DESC, attacktype1_txt
