SELECT siren,
       coalesce(denominationUniteLegale, nomUniteLegale || ' ' || prenomUsuelUniteLegale)
           AS raison_sociale
FROM legal_units
