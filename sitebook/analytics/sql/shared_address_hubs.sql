WITH {{sites}}
SELECT postal_area AS code_postal, street_number, street_name,
       count(DISTINCT siren) AS owner_count,
       count(*) AS active_count,
       count(qpv_code) AS zone_site_count
FROM sites
WHERE is_active AND has_address
GROUP BY ALL
HAVING owner_count >= 10
