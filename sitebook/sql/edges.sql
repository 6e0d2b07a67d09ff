{{features}},
shapes AS (
    SELECT *, if(kind = 'Polygon', json_array(coordinates), coordinates)::DOUBLE[][][][] AS shape
    FROM features
    WHERE code_qp IS NOT NULL AND kind IS NOT NULL
),
polygons AS (
    SELECT feature_id, code_qp, lib_qp, unnest(shape) AS rings,
           generate_subscripts(shape, 1) AS polygon_id
    FROM shapes
),
rings AS (
    SELECT * EXCLUDE (rings), unnest(rings) AS ring, generate_subscripts(rings, 1) AS ring_id
    FROM polygons
),
edges AS MATERIALIZED (
    SELECT feature_id, code_qp, lib_qp, polygon_id, ring_id,
           a[1] AS x1, a[2] AS y1, b[1] AS x2, b[2] AS y2
    FROM (SELECT *, unnest(ring) AS a, unnest(ring[2:] || [ring[1]]) AS b FROM rings)
),
boxes AS (
    SELECT feature_id, polygon_id, min(x1) AS west, max(x1) AS east, min(y1) AS south,
           max(y1) AS north
    FROM edges
    GROUP BY ALL
)
