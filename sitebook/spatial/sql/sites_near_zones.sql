WITH {{sites}},
{{edges}},
positions AS (
    SELECT DISTINCT siret, x_longitude AS px, y_latitude AS py,
           111320 * cos(radians(py)) AS x_metres
    FROM geolocation
    SEMI JOIN (FROM sites WHERE is_active AND NOT is_qpv) USING (siret)
    WHERE isfinite(x_longitude) AND isfinite(y_latitude)
),
segments AS (
    SELECT *,
           (x1 - px) * x_metres AS ax, (y1 - py) * 111320 AS ay,
           (x2 - x1) * x_metres AS dx, (y2 - y1) * 111320 AS dy,
           if(dx = 0 AND dy = 0, 0,
              least(1, greatest(0, -(ax * dx + ay * dy) / (dx ** 2 + dy ** 2)))) AS along
    FROM positions
    JOIN boxes ON px BETWEEN west - 0.02 AND east + 0.02
        AND py BETWEEN south - 0.003 AND north + 0.003
    JOIN edges USING (feature_id, polygon_id)
),
ring_tests AS (
    SELECT siret, px, py, feature_id, polygon_id, code_qp,
           min(sqrt((ax + along * dx) ** 2 + (ay + along * dy) ** 2)) AS metres,
           {{ring_allows_point}} AS allowed
    FROM segments
    GROUP BY siret, px, py, feature_id, polygon_id, code_qp, ring_id
),
distances AS (
    SELECT siret, code_qp AS qpv_code, if(bool_and(allowed), 0, min(metres)) AS metres
    FROM ring_tests
    GROUP BY siret, px, py, feature_id, polygon_id, code_qp
)
SELECT siret, qpv_code, min(metres) AS distance_m FROM distances WHERE metres <= 300 GROUP BY ALL
