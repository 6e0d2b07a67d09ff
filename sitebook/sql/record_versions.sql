record_versions AS (
    SELECT DISTINCT * FROM establishments
    UNION ALL BY NAME
    SELECT DISTINCT * FROM establishment_updates
)
