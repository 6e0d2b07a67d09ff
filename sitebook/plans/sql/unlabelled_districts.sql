SELECT siret, plg_qp24 AS qpv_code, plg_qp24 AS nom_qpv FROM geolocation
