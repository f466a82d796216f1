WITH {{label_families}},
labels AS (
    SELECT eventid, field, label
    FROM incident_docs
    UNPIVOT (label FOR field IN (country_txt, region_txt, provstate, city, attacktype1_txt,
                                 targtype1_txt, gname, weaptype1_txt))
)
SELECT eventid, field, label, usual_label
FROM labels JOIN label_families USING (field, label)
WHERE label <> usual_label
