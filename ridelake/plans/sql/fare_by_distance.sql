SELECT year(ride_date)::INT AS ride_year, least(floor(distance_km), 30)::INT AS km_band,
    count(*) AS rides, avg(distance_km) AS avg_km, avg(fare) AS avg_ticket,
    sum(fare) / nullif(sum(distance_km), 0) AS fare_per_km
FROM {{silver}}
WHERE ride_date IS NOT NULL AND trip_ok AND fare IS NOT NULL
GROUP BY ALL
