owners AS (
    SELECT siren,
           min(coalesce(denominationUniteLegale, nomUniteLegale || ' ' || prenomUsuelUniteLegale))
               AS raison_sociale
    FROM legal_units
    GROUP BY siren
)
