SELECT country_txt,
       row_number() OVER (PARTITION BY country_txt ORDER BY {{toll}} DESC, eventid)::INT
           AS position,
       eventid, {{toll}} AS casualties, iyear, city, attacktype1_txt, summary
FROM incident_docs
WHERE country_txt IS NOT NULL
QUALIFY position <= 5
