WITH {{located}}
SELECT cells_per_degree, floor(lat * cells_per_degree)::INT AS cell_y,
       floor(lon * cells_per_degree)::INT AS cell_x, count(*) AS incidents,
       sum(toll)::BIGINT AS casualties, avg(lat) AS mean_lat, avg(lon) AS mean_lon
FROM (SELECT lat, lon, toll, unnest([1, 4, 16]) AS cells_per_degree FROM located)
GROUP BY ALL
