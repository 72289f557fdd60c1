SELECT key, pickup_time, fare_amount::VARCHAR::DECIMAL(18, 2) AS fare_amount,
    pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude,
    passenger_count::INT AS passenger_count, arrived_at
FROM {{topic}}
WHERE is_valid AND delay BETWEEN 0 AND 72 * 3600
QUALIFY row_number() OVER (
    PARTITION BY key, pickup_time ORDER BY arrived_at, partition_no, msg_offset
) = 1
