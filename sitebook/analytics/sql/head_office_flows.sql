WITH {{sites}},
heads AS (
    SELECT siren, siret AS head_siret, department AS head_department
    FROM sites
    WHERE etablissementSiege
    QUALIFY row_number() OVER (PARTITION BY siren ORDER BY siret) = 1
)
SELECT head_department, department AS branch_department,
       count(*) AS branch_count,
       count(qpv_code) AS zone_branch_count,
       count(DISTINCT siren) AS owner_count
FROM sites
JOIN heads USING (siren)
WHERE is_active AND siret <> head_siret
GROUP BY ALL
