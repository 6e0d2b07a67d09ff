WITH records AS (
    SELECT *, DATE '2026-01-01' AS as_of, {{department}} AS department
    FROM establishments
    WHERE department IS NOT NULL
),
positions AS (
    SELECT *
    FROM geolocation
    SEMI JOIN records ON records.siret = geolocation.siret
        AND starts_with(plg_code_commune, department)
    WHERE epsg = '2154'
),
{{enriched}}
SELECT department, {{export_columns}} FROM enriched
