WITH records AS (
    SELECT *, DATE '2026-01-01' AS as_of
    FROM establishments
    WHERE starts_with(codePostalEtablissement, '974')
),
positions AS (SELECT * FROM geolocation WHERE starts_with(plg_code_commune, '974')),
{{enriched}}
SELECT {{export_columns}} FROM enriched
