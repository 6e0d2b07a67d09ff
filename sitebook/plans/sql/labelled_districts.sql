WITH {{district_labels}}
SELECT siret, plg_qp24 AS qpv_code, coalesce(label, plg_qp24) AS nom_qpv
FROM geolocation
LEFT JOIN district_labels ON qpv_code = plg_qp24
