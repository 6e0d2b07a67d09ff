records AS (
    SELECT *, DATE '2026-01-01' AS as_of
    FROM establishments
    WHERE starts_with(codePostalEtablissement, '78')
),
positions AS (
    SELECT * FROM geolocation WHERE epsg = '2154' AND starts_with(plg_code_commune, '78')
),
{{enriched}}
