SELECT left(plg_code_commune, 2) AS department,
       count(*) AS row_count,
       count(*) FILTER (qualite_xy = '11') AS xy_11,
       count(*) FILTER (qualite_xy = '12') AS xy_12,
       count(*) FILTER (qualite_xy = '21') AS xy_21,
       count(*) FILTER (qualite_xy = '22') AS xy_22,
       count(*) FILTER (qualite_xy = '33') AS xy_33,
       count(*) FILTER ((qualite_xy IN ('11', '12', '21', '22', '33')) IS NOT TRUE) AS xy_other,
       count(*) FILTER (qualite_qp24 = '1') / count(*) AS sure_zone_share,
       avg(distance_precision) FILTER (isfinite(distance_precision)) AS mean_precision_m
FROM geolocation
GROUP BY 1
