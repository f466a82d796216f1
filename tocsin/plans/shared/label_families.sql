counts AS (
    SELECT field, label, nfc_normalize(lower(trim(label, ' '))) AS family, count(*) AS n
    FROM incident_docs
    UNPIVOT (label FOR field IN (country_txt, region_txt, provstate, city, attacktype1_txt,
                                 targtype1_txt, gname, weaptype1_txt))
    GROUP BY ALL
),
label_families AS (
    SELECT field, label, n,
           first_value(label) OVER (PARTITION BY field, family ORDER BY n DESC, label)
               AS usual_label,
           sum(n) OVER (PARTITION BY field, family)::BIGINT AS family_n
    FROM counts
    QUALIFY count(*) OVER (PARTITION BY field, family) > 1
)
