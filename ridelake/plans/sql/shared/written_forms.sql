trim(pickup_datetime, ' ') AS written,
regexp_replace(written, '\d', '9', 'g') AS form,
coalesce(pickup_latitude BETWEEN -75 AND -73 AND pickup_longitude BETWEEN 40 AND 42, false)
    AS turn_start,
coalesce(
    dropoff_latitude BETWEEN -75 AND -73 AND dropoff_longitude BETWEEN 40 AND 42, false
) AS turn_finish,
[pickup_longitude, pickup_latitude] AS start,
[dropoff_longitude, dropoff_latitude] AS finish
