WITH {{located_sites}},
cells AS (
    SELECT floor(x / 200)::BIGINT AS cell_x, floor(y / 200)::BIGINT AS cell_y,
           count(*) AS active_count, count(qpv_code) AS zone_site_count
    FROM located_sites
    GROUP BY ALL
)
SELECT own.*, sum(other.active_count)::BIGINT AS around_count
FROM cells own
JOIN cells other
  ON other.cell_x BETWEEN own.cell_x - 1 AND own.cell_x + 1
 AND other.cell_y BETWEEN own.cell_y - 1 AND own.cell_y + 1
GROUP BY ALL
