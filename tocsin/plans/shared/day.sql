CASE WHEN iyear BETWEEN 1900 AND 2100 THEN try(make_date(iyear, imonth, iday)) END
