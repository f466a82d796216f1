WITH {{typed_requests}},
cells AS (
    SELECT unnest(['iyear', 'imonth', 'iday', 'nkill', 'nwound', 'timestamp', 'location',
                   'success', 'suicide', 'extended']) AS field,
           unnest([iyear, imonth, iday, nkill, nwound, "timestamp", location,
                   success, suicide, extended]) AS value,
           unnest([v IS NOT NULL FOR v IN ints]
                  || [coalesce(format_name <> 'iso', false), point IS NOT NULL]
                  || [v IS NOT NULL FOR v IN flags]) AS fits
    FROM read_requests
),
vetted AS (
    SELECT *, CASE WHEN NOT fits THEN value END AS misfit,
           count(misfit) OVER (PARTITION BY field, value) AS alike
    FROM cells
)
SELECT field, count(*) - count(value) AS missing, count(*) FILTER (fits) AS accepted,
       count(misfit) AS refused, first(misfit ORDER BY alike DESC, misfit) AS top_refused
FROM vetted
GROUP BY field
