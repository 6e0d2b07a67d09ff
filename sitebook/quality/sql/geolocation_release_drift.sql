WITH releases AS (
    SELECT false AS is_new, plg_code_commune, plg_qp24,
           [epsg::VARCHAR, qualite_xy::VARCHAR, qualite_qp24::VARCHAR] AS codes
    FROM geolocation_prior
    UNION ALL
    SELECT true, plg_code_commune, plg_qp24, [epsg, qualite_xy, qualite_qp24] FROM geolocation
),
codes AS (
    SELECT is_new, left(plg_code_commune, 2) AS department,
           unnest(['epsg', 'qualite_xy', 'qualite_qp24', 'plg_qp24']) AS column_name,
           unnest(codes || [if(plg_qp24 NOT IN ('', 'CSZ', 'HZ'), 'district', plg_qp24)]) AS code
    FROM releases
),
counts AS (
    SELECT department, column_name,
           count(*) FILTER (NOT is_new) AS a,
           count(*) FILTER (is_new) AS b,
           (sum(a) OVER (PARTITION BY department, column_name))::BIGINT AS prior_rows,
           (sum(b) OVER (PARTITION BY department, column_name))::BIGINT AS latest_rows
    FROM codes
    GROUP BY department, column_name, code
),
tests AS (
    SELECT department, column_name, prior_rows, latest_rows, count(*) - 1 AS freedom,
           sum((a * latest_rows - b * prior_rows) ** 2 / (a + b))
               / nullif(prior_rows * latest_rows, 0) AS chi_square
    FROM counts
    GROUP BY department, column_name, prior_rows, latest_rows
)
SELECT department, column_name, prior_rows, latest_rows,
       chi_square / (prior_rows + latest_rows) AS shift,
       coalesce(
           shift >= 0.01 AND chi_square > freedom + 2 * sqrt(freedom * ln(1000)) + 2 * ln(1000),
           true
       ) AS drifted
FROM tests
