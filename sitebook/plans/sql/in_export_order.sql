WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siren, siret, type_etablissement, code_postal, ville, adresse, dateCreationEtablissement,
       etatAdministratifEtablissement, dateFermetureEtablissement, dateDebut
FROM cleaned
