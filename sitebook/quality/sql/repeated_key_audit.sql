SELECT * FROM (
    SELECT 'establishments' AS source_table, siret AS key_value,
           count(*) AS row_count, count(DISTINCT t) AS version_count
    FROM establishments t GROUP BY siret
    UNION ALL
    SELECT 'geolocation', siret, count(*), count(DISTINCT t) FROM geolocation t GROUP BY siret
    UNION ALL
    SELECT 'legal_units', siren, count(*), count(DISTINCT t) FROM legal_units t GROUP BY siren
    UNION ALL
    SELECT 'zone_labels', code_qp, count(*), count(DISTINCT t) FROM zone_labels t GROUP BY code_qp
)
WHERE key_value IS NOT NULL AND row_count > 1
