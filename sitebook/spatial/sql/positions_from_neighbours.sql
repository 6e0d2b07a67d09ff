WITH {{located_sites}},
places AS (
    SELECT siret, 1 AS breadth, [postal_area, street_name, street_number] AS place
    FROM sites WHERE is_active AND has_address
    UNION ALL
    SELECT siret, 2, [postal_area, street_name]
    FROM sites WHERE is_active AND postal_area || street_name IS NOT NULL
    UNION ALL
    SELECT siret, 3, [codeCommuneEtablissement]
    FROM sites WHERE is_active AND codeCommuneEtablissement IS NOT NULL
),
centres AS (
    SELECT breadth, place, median(x) AS x, median(y) AS y, count(*) AS neighbour_count
    FROM places
    JOIN points USING (siret)
    GROUP BY ALL
),
placed AS (
    SELECT siret
    FROM geolocation
    WHERE isfinite(x) AND isfinite(y) OR isfinite(x_longitude) AND isfinite(y_latitude)
)
SELECT siret, x, y, ['address', 'street', 'commune'][breadth] AS matched_on, neighbour_count
FROM places
ANTI JOIN placed USING (siret)
JOIN centres USING (breadth, place)
QUALIFY breadth = min(breadth) OVER (PARTITION BY siret)
