SELECT dateDernierTraitementEtablissement::DATE AS event_day,
       {{department}} AS department,
       count(*) AS update_count,
       count(*) FILTER (etatAdministratifEtablissement = 'F') AS closed_count,
       count(*) FILTER (received_at > dateDernierTraitementEtablissement + INTERVAL 72 HOUR)
           AS late_count
FROM (SELECT DISTINCT * FROM establishment_updates)
GROUP BY ALL
