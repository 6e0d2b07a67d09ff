WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, dateCreationEtablissement, dateDebut FROM cleaned
