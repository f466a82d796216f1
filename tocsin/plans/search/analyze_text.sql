WITH texts AS (
    SELECT eventid, field, regexp_extract_all(lower(text), '[\pL\pN]+') AS tokens
    FROM incident_docs
    UNPIVOT (text FOR field IN (country_txt, region_txt, provstate, city, attacktype1_txt,
                                targtype1_txt, gname, weaptype1_txt, summary))
),
terms AS (
    SELECT eventid, field, (generate_subscripts(tokens, 1) - 1)::INT AS pos, unnest(tokens) AS term
    FROM texts
)
SELECT * FROM terms
WHERE field NOT IN ('country_txt', 'region_txt', 'attacktype1_txt', 'summary')
   OR term NOT IN (SELECT word FROM stop_words)
