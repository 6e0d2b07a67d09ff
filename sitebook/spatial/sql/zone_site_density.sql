WITH {{sites}},
{{edges}},
ring_areas AS (
    SELECT feature_id, code_qp, min(y1) AS lowest, max(y1) AS highest,
           if(ring_id = 1, 0.5, -0.5)
               * abs(sum((x1 - west) * (y2 - south) - (x2 - west) * (y1 - south))) AS square_degrees
    FROM edges
    JOIN boxes USING (feature_id, polygon_id)
    GROUP BY feature_id, code_qp, polygon_id, ring_id
),
areas AS (
    SELECT code_qp,
           sum(square_degrees) * 111.32 ** 2 * cos(radians((min(lowest) + max(highest)) / 2)) AS km2
    FROM ring_areas
    GROUP BY feature_id, code_qp
),
counted AS (
    SELECT code_qp AS qpv_code, max(km2) AS area_km2,
           (SELECT count(*) FROM sites WHERE is_active AND sites.qpv_code = code_qp) AS active_count
    FROM areas
    GROUP BY code_qp
)
SELECT *, active_count / nullif(area_km2, 0) AS sites_per_km2 FROM counted
