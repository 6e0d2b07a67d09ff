WITH {{sites}},
places AS (
    SELECT DISTINCT siret, districts.qpv_code, postal_area, street_number, street_name
    FROM geolocation LEFT JOIN districts USING (siret) LEFT JOIN sites USING (siret)
    WHERE plg_qp24 <> ''
),
moves AS (
    SELECT DISTINCT origin.siret AS old_siret, destination.siret AS new_siret,
           origin.qpv_code AS old_code, destination.qpv_code AS new_code
    FROM succession_links
    JOIN places origin ON origin.siret = siretEtablissementPredecesseur
    JOIN places destination ON destination.siret = siretEtablissementSuccesseur
    WHERE continuiteEconomique AND origin.siret <> destination.siret
      AND (origin.postal_area = destination.postal_area
           AND origin.street_name = destination.street_name
           AND origin.street_number IS NOT DISTINCT FROM destination.street_number) IS NOT TRUE
)
SELECT qpv_code,
       count(*) FILTER (old_code IS DISTINCT FROM qpv_code) AS moved_in,
       count(*) FILTER (new_code IS DISTINCT FROM qpv_code) AS moved_out,
       count(*) FILTER (old_code = new_code) AS moved_within,
       moved_in - moved_out AS net_gain
FROM (SELECT DISTINCT qpv_code FROM districts)
JOIN moves ON qpv_code IN (old_code, new_code)
GROUP BY qpv_code
