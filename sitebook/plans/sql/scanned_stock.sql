SELECT siren, siret, etablissementSiege, codePostalEtablissement, libelleCommuneEtablissement,
       numeroVoieEtablissement, libelleVoieEtablissement, dateCreationEtablissement, dateDebut,
       etatAdministratifEtablissement
FROM establishments
