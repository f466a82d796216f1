SELECT attacktype1_txt, targtype1_txt, count(*) AS incidents,
       coalesce(sum({{toll}}), 0)::BIGINT AS casualties, avg(success::INT) AS success_rate,
       avg(suicide::INT) AS suicide_rate, avg(extended::INT) AS extended_rate
FROM incident_docs
WHERE attacktype1_txt IS NOT NULL AND targtype1_txt IS NOT NULL
GROUP BY CUBE (attacktype1_txt, targtype1_txt)
