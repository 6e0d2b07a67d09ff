WITH records AS (SELECT * FROM establishments),
{{cleaned}}
SELECT siret, etablissementSiege, type_etablissement FROM cleaned
