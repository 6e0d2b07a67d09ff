SELECT siret, plg_qp24 AS qpv_code, coalesce(plg_qp24, '') NOT IN ('', 'CSZ', 'HZ') AS is_qpv
FROM geolocation
