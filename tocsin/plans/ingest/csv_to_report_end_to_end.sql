WITH {{export_records}}, {{vetted_records}},
stored AS (
    SELECT * FROM vetted
    WHERE accepted AND eventid <> ''
    QUALIFY row_number() OVER (PARTITION BY eventid ORDER BY file_path DESC, line_no DESC) = 1
)
SELECT region_txt, count(*) AS incidents, sum({{toll}})::BIGINT AS casualties,
       count(*) FILTER (coalesce(nkill::BIGINT + nwound > 50, true)) AS critical
FROM stored
GROUP BY region_txt
