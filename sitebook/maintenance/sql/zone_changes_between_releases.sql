WITH {{sites}},
earlier AS (
    SELECT SIRET AS siret, min(PLG_QP24) FILTER (PLG_QP24 NOT IN ('', 'CSZ', 'HZ')) AS old_code
    FROM geolocation_prior
    GROUP BY 1
)
SELECT siret, siren, old_code, qpv_code AS new_code,
       CASE WHEN old_code IS NULL THEN 'entered' WHEN qpv_code IS NULL THEN 'left'
           ELSE 'switched' END
           AS change_type
FROM sites
JOIN earlier USING (siret)
SEMI JOIN geolocation USING (siret)
WHERE is_active AND old_code IS DISTINCT FROM qpv_code
