SELECT siret, qualite_qp24 AS QUALITE_QP24, {{zone_quality}} AS qpv_qualite FROM geolocation
