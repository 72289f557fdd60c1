SELECT 'taxi-fares' AS topic, NULL::BLOB AS msg_key,
    concat_ws(',',
        CASE WHEN key IS NOT NULL THEN 'key' END,
        CASE WHEN fare_amount IS NOT NULL THEN 'fare_amount' END,
        CASE WHEN pickup_datetime IS NOT NULL THEN 'pickup_datetime' END,
        CASE WHEN pickup_longitude IS NOT NULL THEN 'pickup_longitude' END,
        CASE WHEN pickup_latitude IS NOT NULL THEN 'pickup_latitude' END,
        CASE WHEN dropoff_longitude IS NOT NULL THEN 'dropoff_longitude' END,
        CASE WHEN dropoff_latitude IS NOT NULL THEN 'dropoff_latitude' END,
        CASE WHEN passenger_count IS NOT NULL THEN 'passenger_count' END
    ) AS json_fields,
    {{ride_fields}}
FROM {{bronze}}
