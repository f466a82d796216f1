WITH {{export_records}}, {{vetted_records}}
SELECT file_path, count(*) FILTER (accepted) AS sent, count(*) FILTER (NOT accepted) AS errors
FROM vetted
GROUP BY file_path
