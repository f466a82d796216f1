WITH vetted AS (
    SELECT *,
           CASE WHEN NOT coalesce(iyear BETWEEN 1900 AND 2100, false) THEN 'none'
                WHEN NOT coalesce(imonth BETWEEN 1 AND 12, false) THEN 'year'
                WHEN {{day}} IS NULL THEN 'month'
                ELSE 'day' END AS date_precision
    FROM incident_docs
)
SELECT eventid, date_precision,
       CASE date_precision WHEN 'year' THEN make_date(iyear, 1, 1)
                           WHEN 'month' THEN make_date(iyear, imonth, 1)
                           WHEN 'day' THEN make_date(iyear, imonth, iday) END AS period_start,
       CASE date_precision WHEN 'year' THEN make_date(iyear, 12, 31)
                           WHEN 'month' THEN last_day(period_start)
                           WHEN 'day' THEN period_start END AS period_end
FROM vetted
