features AS (
    SELECT row_number() OVER () AS feature_id,
           feature ->> '$.properties.code_qp' AS code_qp,
           feature ->> '$.properties.lib_qp' AS lib_qp,
           feature ->> '$.geometry.type' AS kind,
           feature -> '$.geometry.coordinates' AS coordinates
    FROM (
        SELECT unnest(json_extract(content, '$.features[*]')) AS feature
        FROM zone_outlines
        WHERE json_valid(content)
    )
)
