{{sites}},
points AS (
    SELECT siret, x, y
    FROM geolocation
    WHERE epsg = '2154' AND isfinite(x) AND isfinite(y)
    QUALIFY row_number() OVER (PARTITION BY siret ORDER BY x, y) = 1
),
located_sites AS (SELECT * FROM sites JOIN points USING (siret) WHERE is_active)
