SELECT siret, codePostalEtablissement FROM establishments WHERE codePostalEtablissement LIKE '78%'
