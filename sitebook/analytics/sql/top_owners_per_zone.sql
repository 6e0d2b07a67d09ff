WITH {{sites}},
{{owners}},
holdings AS (
    SELECT qpv_code, siren, count(*) AS active_count
    FROM sites
    WHERE is_active AND is_qpv AND siren IS NOT NULL
    GROUP BY ALL
)
SELECT qpv_code,
       (row_number() OVER (PARTITION BY qpv_code ORDER BY active_count DESC, siren))::INT
           AS owner_rank,
       siren, raison_sociale, active_count
FROM holdings
LEFT JOIN owners USING (siren)
QUALIFY owner_rank <= 3
