WITH {{sites}},
outcomes AS (
    SELECT department, is_qpv,
           CASE
               WHEN bool_or(epsg = '2154' AND starts_with(plg_code_commune, department)) THEN 'kept'
               WHEN bool_or(epsg = '2154') THEN 'other_commune'
               WHEN count(geolocation.siret) > 0 THEN 'other_epsg'
               ELSE 'no_row'
           END AS outcome
    FROM sites
    LEFT JOIN geolocation ON geolocation.siret = sites.siret
    WHERE department IS NOT NULL
    GROUP BY sites.siret, department, is_qpv
)
SELECT department, outcome, count(*) AS site_count, count(*) FILTER (is_qpv) AS zone_site_count
FROM outcomes
GROUP BY ALL
