WITH {{summary_terms}},
used AS (
    SELECT DISTINCT eventid, region_txt, term
    FROM summary_terms JOIN incident_docs USING (eventid)
    WHERE region_txt IS NOT NULL
),
scored AS (
    SELECT *, region_docs / region_size AS f,
           all_docs / (SELECT count(DISTINCT eventid) FROM used) AS b
    FROM (SELECT region_txt, term, count(*) AS region_docs FROM used GROUP BY ALL)
    JOIN (SELECT term, count(*) AS all_docs FROM used GROUP BY ALL) USING (term)
    JOIN (SELECT region_txt, count(DISTINCT eventid) AS region_size FROM used GROUP BY ALL)
        USING (region_txt)
)
SELECT region_txt,
       row_number() OVER (PARTITION BY region_txt
                          ORDER BY round((f - b) * f / b, 9) DESC, term)::INT AS position,
       term, region_docs, all_docs, (f - b) * f / b AS score
FROM scored
WHERE region_docs >= 3 AND f > b
QUALIFY position <= 10
