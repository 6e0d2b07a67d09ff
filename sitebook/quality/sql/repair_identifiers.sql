WITH cells AS (
    SELECT DISTINCT siret, codeCommuneEtablissement AS commune, unnest([
        {column_name: 'siret', raw_value: siret, fewest: 6, width: 14},
        {column_name: 'siren', raw_value: siren, fewest: 1, width: 9},
        {column_name: 'codePostalEtablissement', raw_value: codePostalEtablissement,
         fewest: 4, width: 5}
    ], recursive := true)
    FROM establishments
),
repairs AS (
    SELECT *, regexp_replace(raw_value, '[\s\pZ\x0b\x85]', '', 'g') AS digits,
           lpad(digits, width, '0') AS repaired_value
    FROM cells
    WHERE regexp_full_match(digits, '\d+') AND length(digits) BETWEEN fewest AND width
      AND repaired_value <> raw_value
)
SELECT siret, column_name, raw_value, repaired_value,
       CASE column_name
           WHEN 'siret' THEN repaired_value IN (SELECT siret FROM geolocation)
           WHEN 'siren' THEN repaired_value IN (SELECT siren FROM legal_units)
           ELSE repaired_value[:2] = if(commune[:2] IN ('2A', '2B'), '20', commune[:2])
       END IS TRUE AS confirmed
FROM repairs
