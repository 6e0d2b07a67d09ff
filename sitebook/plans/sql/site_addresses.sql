WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, numeroVoieEtablissement, libelleVoieEtablissement, adresse FROM cleaned
