WITH RECURSIVE {{located}},
busy AS (
    SELECT floor(4 * lat)::INT AS cell_y,
           floor(4 * CASE WHEN lon = 180 THEN -180 ELSE lon END)::INT AS cell_x,
           count(*) AS incidents
    FROM located
    GROUP BY ALL
    HAVING count(*) >= 3
),
touching AS (
    SELECT [a.cell_y, a.cell_x] AS cell, [b.cell_y, b.cell_x] AS other
    FROM busy a JOIN busy b
        ON b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
       AND abs(a.cell_x - b.cell_x) IN (0, 1, 1439)
),
reached AS (
    SELECT cell, other FROM touching
    UNION
    SELECT r.cell, t.other FROM reached r JOIN touching t ON t.cell = r.other
)
SELECT busy.*, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
       count(*) OVER (PARTITION BY hotspot) AS hotspot_cells,
       sum(incidents) OVER (PARTITION BY hotspot)::BIGINT AS hotspot_incidents
FROM busy
JOIN (SELECT cell, min(other) AS hotspot FROM reached GROUP BY cell) ON cell = [cell_y, cell_x]
