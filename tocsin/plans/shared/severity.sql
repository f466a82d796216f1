CASE WHEN casualties = 0 THEN 'Low' WHEN casualties <= 10 THEN 'Medium'
     WHEN casualties <= 50 THEN 'High' ELSE 'Critical' END
