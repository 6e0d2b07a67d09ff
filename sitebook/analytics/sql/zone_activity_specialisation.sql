WITH {{sites}},
shares AS (
    SELECT qpv_code, division,
           count(*) AS active_count,
           count(*) / sum(count(*)) OVER (PARTITION BY qpv_code) AS zone_share,
           sum(count(*)) OVER (PARTITION BY division) / sum(count(*)) OVER () AS national_share
    FROM sites
    WHERE is_active AND division IS NOT NULL
    GROUP BY qpv_code, division
)
SELECT *, zone_share / national_share AS location_quotient FROM shares WHERE qpv_code IS NOT NULL
