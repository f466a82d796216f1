WITH {{summary_terms}},
postings AS (SELECT term, eventid, count(*) AS freq FROM summary_terms GROUP BY ALL)
SELECT term, count(*) AS doc_freq, sum(freq)::BIGINT AS total_freq, max(freq) AS max_freq,
       min(eventid) AS first_eventid
FROM postings
GROUP BY term
