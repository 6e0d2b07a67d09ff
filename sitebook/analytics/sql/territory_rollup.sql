WITH {{sites}},
placed AS (
    SELECT siren, qpv_code, codeCommuneEtablissement AS commune_code,
           left(commune_code, 2) AS department
    FROM sites
    WHERE is_active
)
SELECT CASE grouping(department, commune_code) WHEN 0 THEN 'commune' WHEN 1 THEN 'department'
           ELSE 'country' END AS area_level,
       department, commune_code,
       count(*) AS active_count,
       count(qpv_code) AS zone_count,
       count(qpv_code) / nullif(count(*), 0) AS zone_share,
       count(DISTINCT siren) AS owner_count
FROM placed
GROUP BY ROLLUP (department, commune_code)
