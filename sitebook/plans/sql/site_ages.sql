WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, dateCreationEtablissement, dateFermetureEtablissement,
       round((coalesce(closed, DATE '2026-01-01') - created) / 365.25::DOUBLE, 1) + 0.0
           AS age_entreprise
FROM cleaned
