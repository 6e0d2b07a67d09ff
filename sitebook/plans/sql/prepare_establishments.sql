WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siren, siret, type_etablissement, code_postal, ville, adresse,
       etatAdministratifEtablissement, dateCreationEtablissement, dateDebut,
       dateFermetureEtablissement
FROM cleaned
