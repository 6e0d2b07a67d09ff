SELECT 'geolocation' AS source_table, siret, epsg AS EPSG, plg_qp24 AS PLG_QP24,
       qualite_qp24 AS QUALITE_QP24, qualite_xy AS QUALITE_XY, plg_code_commune AS PLG_CODE_COMMUNE
FROM geolocation
WHERE epsg = '2154'
UNION ALL
SELECT 'geolocation_prior', SIRET, EPSG::VARCHAR, PLG_QP24,
       QUALITE_QP24::VARCHAR, QUALITE_XY::VARCHAR, PLG_CODE_COMMUNE
FROM geolocation_prior
WHERE EPSG = 2154
