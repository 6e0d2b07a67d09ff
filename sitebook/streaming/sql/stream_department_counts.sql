WITH {{current_records}}
SELECT {{department}} AS department,
       count(*) AS site_count,
       count(*) FILTER (etatAdministratifEtablissement = 'A') AS active_count,
       count(update_id) AS updated_count
FROM current_records
GROUP BY 1
