SELECT date_trunc('hour', pickup_time) AS window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, area_id)::INT AS area_rank,
    area_id, area_name, count(*) AS pickups
FROM {{topic}}
JOIN ride_areas
    ON pickup_longitude BETWEEN min_longitude AND max_longitude
    AND pickup_latitude BETWEEN min_latitude AND max_latitude
WHERE area_kind = 'district' AND delay BETWEEN 0 AND 7200
GROUP BY window_start, area_id, area_name
QUALIFY area_rank <= 3
