WITH points AS (
    SELECT DISTINCT siret, plg_code_commune, x, y
    FROM geolocation
    WHERE epsg = '2154' AND isfinite(x) AND isfinite(y)
      AND siret IS NOT NULL AND plg_code_commune IS NOT NULL
),
centres AS (SELECT plg_code_commune, median(x) AS mx, median(y) AS my FROM points GROUP BY 1)
SELECT points.*, sqrt((x - mx) ** 2 + (y - my) ** 2) AS distance_m
FROM points
JOIN centres USING (plg_code_commune)
WHERE distance_m > 10000
