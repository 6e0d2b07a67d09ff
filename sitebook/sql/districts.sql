districts AS (
    SELECT siret, min(plg_qp24) AS qpv_code
    FROM geolocation
    WHERE plg_qp24 NOT IN ('', 'CSZ', 'HZ')
    GROUP BY siret
)
