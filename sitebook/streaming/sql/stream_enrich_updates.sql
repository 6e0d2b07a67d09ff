WITH records AS (SELECT DISTINCT *, DATE '2026-02-01' AS as_of FROM establishment_updates),
positions AS (SELECT * FROM geolocation WHERE epsg = '2154'),
{{enriched}}
SELECT update_id, {{export_columns}} FROM enriched
