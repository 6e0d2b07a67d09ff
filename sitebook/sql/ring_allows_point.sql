-- Over the edges of one ring: (px, py) is on it, inside an outer ring or outside a hole.
bool_or(
    (x2 - x1) * (py - y1) = (y2 - y1) * (px - x1)
    AND px BETWEEN least(x1, x2) AND greatest(x1, x2)
    AND py BETWEEN least(y1, y2) AND greatest(y1, y2)
) OR (ring_id = 1) = (
    count(*) FILTER (
        (y1 <= py) <> (y2 <= py) AND ((x2 - x1) * (py - y1) > (y2 - y1) * (px - x1)) = (y2 > y1)
    ) % 2 = 1
)
