summary_terms AS (
    SELECT * FROM (
        SELECT eventid, unnest(tokens) AS term, generate_subscripts(tokens, 1) - 1 AS pos
        FROM (SELECT eventid, regexp_extract_all(lower(summary), '[\pL\pN]+') AS tokens
              FROM incident_docs)
    )
    WHERE term NOT IN (SELECT word FROM stop_words)
)
