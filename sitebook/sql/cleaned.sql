-- Needs the site records to be defined as "records".
cleaned AS (
    SELECT * REPLACE (created AS dateCreationEtablissement, period_start AS dateDebut),
           if(etablissementSiege, 'Siège', 'Établissement') AS type_etablissement,
           codePostalEtablissement AS code_postal,
           libelleCommuneEtablissement AS ville,
           regexp_replace(concat(numeroVoieEtablissement, ' ', libelleVoieEtablissement),
                          {{white_space}}, '', 'g') AS adresse,
           closed AS dateFermetureEtablissement
    FROM (SELECT *, {{dated_columns}} FROM records)
)
