WITH versions AS (
    SELECT * EXCLUDE (location), NULL::BIGINT AS request_seq FROM incident_docs
    UNION ALL BY NAME
    SELECT request_seq, eventid, country_txt, region_txt, provstate, city, attacktype1_txt,
           targtype1_txt, gname, weaptype1_txt, summary
    FROM index_requests
    WHERE eventid <> ''
),
marked AS (
    SELECT *, request_seq IS NULL AS at_start,
           row_number() OVER (PARTITION BY eventid ORDER BY request_seq DESC NULLS LAST) = 1 AS at_end
    FROM versions
),
terms AS (
    SELECT eventid, at_start, at_end, field,
           unnest(regexp_extract_all(lower(text), '[\pL\pN]+')) AS term
    FROM marked
    UNPIVOT (text FOR field IN (country_txt, region_txt, provstate, city, attacktype1_txt,
                                targtype1_txt, gname, weaptype1_txt, summary))
    WHERE at_start OR at_end
),
postings AS (
    SELECT field, term, eventid, bool_or(at_start) AS had, count(*) FILTER (at_end) AS freq
    FROM terms
    WHERE field NOT IN ('country_txt', 'region_txt', 'attacktype1_txt', 'summary')
       OR term NOT IN (SELECT word FROM stop_words)
    GROUP BY ALL
)
SELECT field, term, count(*) FILTER (had) AS docs_before, count(*) FILTER (freq > 0) AS docs_after,
       count(*) FILTER (freq > 0 AND NOT had) AS docs_gained,
       count(*) FILTER (had AND freq = 0) AS docs_lost, sum(freq)::BIGINT AS total_freq
FROM postings
GROUP BY ALL
