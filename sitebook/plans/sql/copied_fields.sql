WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, siren, code_postal, ville, etatAdministratifEtablissement FROM cleaned
