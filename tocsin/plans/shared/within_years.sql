(year_from IS NULL OR iyear >= year_from) AND (year_to IS NULL OR iyear <= year_to)
