WITH {{summary_terms}}, {{query_terms}},
lengths AS (SELECT eventid, count(*) AS len FROM summary_terms GROUP BY ALL),
postings AS (
    SELECT eventid, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
    FROM summary_terms
    GROUP BY eventid, term
),
scored AS (
    SELECT search_id, eventid,
           sum(ln(1 + ((SELECT count(*) FROM lengths) - df + 0.5) / (df + 0.5))
               * tf / (tf + 1.2 * (0.25 + 0.75 * len / (SELECT avg(len) FROM lengths)))) AS score
    FROM (SELECT DISTINCT search_id, term FROM query_terms)
    JOIN saved_searches USING (search_id)
    JOIN postings USING (term)
    JOIN lengths USING (eventid)
    JOIN incident_docs USING (eventid)
    WHERE {{within_years}}
    GROUP BY search_id, eventid
)
SELECT search_id,
       row_number() OVER (PARTITION BY search_id ORDER BY round(score, 6) DESC, eventid)::INT
           AS position,
       eventid, score
FROM scored
QUALIFY position <= 10
