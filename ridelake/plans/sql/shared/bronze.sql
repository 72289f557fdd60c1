(
    SELECT *,
        {{ride_columns}}
    FROM (
        SELECT file_name, line_no, nullif(fields[1], '') AS key, numbers[2] AS fare_amount,
            nullif(fields[3], '') AS pickup_datetime,
            numbers[4] AS pickup_longitude, numbers[5] AS pickup_latitude,
            numbers[6] AS dropoff_longitude, numbers[7] AS dropoff_latitude,
            numbers[8] AS passenger_count
        FROM {{bronze_fields}}
    )
)
