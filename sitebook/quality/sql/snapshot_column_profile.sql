WITH cells AS (
    SELECT 'establishments' AS source_table, column_name, text
    FROM establishments UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        COLUMNS(* EXCLUDE (dateDernierTraitementEtablissement, etablissementSiege))
    ))
    UNION ALL
    SELECT 'legal_units', column_name, text
    FROM legal_units UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'geolocation', column_name, text
    FROM geolocation UNPIVOT INCLUDE NULLS (text FOR column_name IN (
        siret, qualite_xy, epsg, plg_qp24, qualite_qp24, plg_code_commune
    ))
)
SELECT source_table, column_name,
       count(*) AS row_count,
       count(*) - count(text) AS null_count,
       count(*) FILTER (regexp_replace(text, {{white_space}}, '', 'g') = '') AS blank_count,
       count(*) FILTER (text = '[ND]') AS masked_count,
       count(DISTINCT text) AS distinct_count,
       max(length(text))::INT AS max_length
FROM cells
GROUP BY ALL
