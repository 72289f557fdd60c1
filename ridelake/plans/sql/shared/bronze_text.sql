(
    SELECT fields[list_position(names, 'key')] AS key,
        fields[list_position(names, 'fare_amount')] AS fare_amount,
        fields[list_position(names, 'pickup_datetime')] AS pickup_datetime,
        fields[list_position(names, 'pickup_longitude')] AS pickup_longitude,
        fields[list_position(names, 'pickup_latitude')] AS pickup_latitude,
        fields[list_position(names, 'dropoff_longitude')] AS dropoff_longitude,
        fields[list_position(names, 'dropoff_latitude')] AS dropoff_latitude,
        fields[list_position(names, 'passenger_count')] AS passenger_count
    FROM (SELECT fields, string_split(header, ',') AS names FROM {{bronze_fields}})
)
