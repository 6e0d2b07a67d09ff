SELECT SIRET AS siret, EPSG::VARCHAR AS epsg, PLG_QP24 AS plg_qp24,
       QUALITE_QP24::VARCHAR AS qualite_qp24, QUALITE_XY::VARCHAR AS qualite_xy,
       PLG_CODE_COMMUNE AS plg_code_commune, NULL::DOUBLE AS x, NULL::DOUBLE AS y,
       NULL::DOUBLE AS x_longitude, NULL::DOUBLE AS y_latitude,
       DISTANCE_PRECISION AS distance_precision
FROM geolocation_prior
