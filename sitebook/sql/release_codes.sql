siret AS siret, epsg AS EPSG, plg_qp24 AS PLG_QP24, qualite_qp24 AS QUALITE_QP24,
qualite_xy AS QUALITE_XY, plg_code_commune AS PLG_CODE_COMMUNE
