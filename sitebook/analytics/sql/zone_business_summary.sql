WITH {{sites}},
{{district_labels}}
SELECT qpv_code, coalesce(label, qpv_code) AS nom_qpv,
       count(*) AS site_count,
       count(*) FILTER (is_active) AS active_count,
       count(*) FILTER (etatAdministratifEtablissement = 'F') AS closed_count,
       count(*) FILTER (is_active AND etablissementSiege) AS head_office_count,
       count(DISTINCT siren) FILTER (is_active) AS owner_count,
       avg(DATE '2026-01-01' - created) FILTER (is_active) / 365.25::DOUBLE AS mean_age
FROM sites
LEFT JOIN district_labels USING (qpv_code)
WHERE is_qpv
GROUP BY ALL
