WITH usual AS (
    SELECT floor(distance_km)::INT AS km_band, quantile_disc(fare, 0.5) AS usual_fare
    FROM {{silver}}
    WHERE trip_ok AND fare IS NOT NULL
    GROUP BY km_band
    HAVING count(*) >= 20
)
SELECT partition_no, msg_offset, key, fare_amount, km_band, usual_fare
FROM {{topic}} JOIN usual ON km_band = floor(distance_km)
WHERE fare > 4 * usual_fare OR fare < usual_fare / 4
