WITH {{features}},
codes AS (
    SELECT plg_qp24 AS qpv_code FROM geolocation
    UNION SELECT code_qp FROM zone_labels
    UNION SELECT code_qp FROM features
)
SELECT qpv_code,
       (SELECT count(DISTINCT siret) FROM geolocation WHERE plg_qp24 = qpv_code) AS site_count,
       EXISTS (FROM zone_labels WHERE code_qp = qpv_code AND lib_qp <> '') AS has_label,
       EXISTS (FROM features WHERE code_qp = qpv_code AND kind IS NOT NULL) AS has_outline,
       regexp_full_match(qpv_code, 'QN[0-9A-Z]{3}\d\d[A-Z]') AS well_formed
FROM codes
WHERE qpv_code NOT IN ('', 'CSZ', 'HZ')
