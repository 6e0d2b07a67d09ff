WITH {{current_records}}
SELECT siret, siren, etatAdministratifEtablissement, dateDebut, codePostalEtablissement,
       activitePrincipaleEtablissement, dateDernierTraitementEtablissement, update_id
FROM current_records
