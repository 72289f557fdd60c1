SELECT area_id, area_name,
    count(*) FILTER (starts) AS pickups,
    count(*) FILTER (ends) AS dropoffs,
    count(*) FILTER (starts AND ends) AS internal_rides,
    sum(fare) FILTER (starts) AS total_revenue,
    avg(fare) FILTER (starts) AS avg_ticket
FROM (
    SELECT area_id, area_name, fare,
        pickup_longitude BETWEEN min_longitude AND max_longitude
            AND pickup_latitude BETWEEN min_latitude AND max_latitude AS starts,
        dropoff_longitude BETWEEN min_longitude AND max_longitude
            AND dropoff_latitude BETWEEN min_latitude AND max_latitude AS ends
    FROM ride_areas LEFT JOIN {{silver}} ON true
)
GROUP BY area_id, area_name
