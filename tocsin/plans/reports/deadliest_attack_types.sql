SELECT attacktype1_txt, sum({{toll}})::BIGINT AS casualties
FROM incident_docs
WHERE attacktype1_txt IS NOT NULL
GROUP BY attacktype1_txt
ORDER BY casualties DESC, attacktype1_txt
LIMIT 5
