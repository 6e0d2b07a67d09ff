WITH {{enriched_department}}
SELECT * REPLACE (qpv_code AS nom_qpv) FROM (SELECT {{export_columns}} FROM enriched)
