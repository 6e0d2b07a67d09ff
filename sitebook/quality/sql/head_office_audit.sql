WITH {{sites}},
ceased AS (SELECT siren FROM legal_units WHERE etatAdministratifUniteLegale = 'C'),
working AS (
    SELECT siren,
           count(*) AS active_count,
           count(*) FILTER (etablissementSiege) AS head_office_count,
           (siren IN (SELECT siren FROM ceased)) IS TRUE AS unit_ceased
    FROM sites
    WHERE is_active AND siren IS NOT NULL
    GROUP BY siren
)
SELECT * FROM working WHERE head_office_count <> 1 OR unit_ceased
