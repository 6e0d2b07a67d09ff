WITH proposals AS (
    SELECT *, codeCommuneEtablissement AS commune,
           [lpad(nullif(regexp_extract(regexp_replace(field.raw, '[\s\pZ\x0b\x85]', '', 'g'),
                                       '^\d{1,' || field.width || '}$'), ''), field.width, '0')
            FOR field IN [{raw: siret, width: 14}, {raw: siren, width: 9},
                          {raw: codePostalEtablissement, width: 5}]] AS mended
    FROM establishments
),
records AS (
    SELECT * REPLACE (
               if(mended[1] IN (SELECT siret FROM geolocation), mended[1], siret) AS siret,
               if(mended[2] IN (SELECT siren FROM legal_units), mended[2], siren) AS siren,
               if(EXISTS (FROM establishments other
                          WHERE other.codePostalEtablissement = mended[3]
                            AND other.codeCommuneEtablissement = commune),
                  mended[3], codePostalEtablissement) AS codePostalEtablissement),
           DATE '2026-01-01' AS as_of
    FROM proposals
),
positions AS (SELECT * FROM geolocation WHERE epsg = '2154'),
{{enriched}}
SELECT {{export_columns}} FROM enriched
