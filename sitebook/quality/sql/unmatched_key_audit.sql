SELECT * FROM (
    SELECT 'site_without_unit' AS problem, siret AS id_value
    FROM establishments ANTI JOIN legal_units USING (siren)
    UNION
    SELECT 'unit_without_site', siren FROM legal_units ANTI JOIN establishments USING (siren)
    UNION
    SELECT 'site_without_geolocation', siret FROM establishments ANTI JOIN geolocation USING (siret)
    UNION
    SELECT 'geolocation_without_site', siret FROM geolocation ANTI JOIN establishments USING (siret)
)
WHERE id_value IS NOT NULL
