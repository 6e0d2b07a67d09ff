district_labels AS (SELECT code_qp AS qpv_code, min(lib_qp) AS label FROM zone_labels GROUP BY 1)
