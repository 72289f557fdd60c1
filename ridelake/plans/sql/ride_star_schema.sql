SELECT key,
    strftime(pickup_time, '%Y%m%d')::INT AS date_key,
    isodow(pickup_time)::INT AS iso_weekday,
    hour(pickup_time)::INT AS pickup_hour,
    from_x || '_' || from_y AS pickup_location,
    to_x || '_' || to_y AS dropoff_location,
    (from_x + 0.5::DOUBLE) / 100 AS pickup_centre_longitude,
    (from_y + 0.5::DOUBLE) / 100 AS pickup_centre_latitude,
    fare_amount::VARCHAR::DECIMAL(18, 2) AS fare_amount,
    passenger_count::INT AS passenger_count
FROM {{clean}}
