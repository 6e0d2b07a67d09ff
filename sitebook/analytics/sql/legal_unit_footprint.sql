WITH {{sites}},
{{owners}}
SELECT siren, raison_sociale,
       count(*) AS site_count,
       count(*) FILTER (is_active) AS active_count,
       count(qpv_code) FILTER (is_active) AS zone_site_count,
       count(DISTINCT qpv_code) FILTER (is_active) AS zone_count,
       count(DISTINCT department) FILTER (is_active) AS department_count,
       min(created) AS first_created
FROM sites
LEFT JOIN owners USING (siren)
WHERE siren IS NOT NULL
GROUP BY ALL
