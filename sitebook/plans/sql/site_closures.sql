WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, etatAdministratifEtablissement, dateDebut, dateFermetureEtablissement FROM cleaned
