WITH classed AS (
    SELECT source_file, field, value,
           CASE WHEN coalesce(value, '') = '' THEN 'missing'
                WHEN regexp_full_match(value, '[0-9]+') THEN 'digits'
                WHEN regexp_full_match(value, '[\s\v]*\+?[0-9]{1,9}(\.0+)?[\s\v]*') THEN 'lost'
                ELSE 'unreadable' END AS class
    FROM csv_rows UNPIVOT INCLUDE NULLS (value FOR field IN (nkill, nwound))
)
SELECT source_file, field, count(*) FILTER (class = 'missing') AS missing,
       count(*) FILTER (class = 'digits') AS digits,
       count(*) FILTER (class = 'lost') AS recoverable,
       count(*) FILTER (class = 'unreadable') AS unreadable,
       sum(CASE WHEN class = 'lost' THEN regexp_extract(value, '[0-9]+')::INT ELSE 0 END)::BIGINT
           AS lost_total
FROM classed
GROUP BY source_file, field
