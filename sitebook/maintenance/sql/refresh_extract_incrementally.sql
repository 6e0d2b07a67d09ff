WITH {{current_records}},
records AS (SELECT *, DATE '2026-02-01' AS as_of FROM current_records),
positions AS (SELECT * FROM geolocation WHERE epsg = '2154'),
{{enriched}}
SELECT {{export_columns}} FROM enriched
