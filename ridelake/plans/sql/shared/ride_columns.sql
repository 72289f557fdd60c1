-- What the statements derive from a ride's eight fields.
coalesce(trim(key, ' ') <> '', false) AS has_key,
CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare,
coalesce(fare_amount BETWEEN 0.01 AND 1000, false) AS fare_ok,
CASE WHEN isfinite(passenger_count) THEN passenger_count END AS party,
coalesce(passenger_count IN (1, 2, 3, 4, 5, 6), false) AS party_ok,
CASE
    WHEN regexp_matches(pickup_datetime, '^ *\d{4}-\d\d-\d\d')
        AND NOT regexp_matches(pickup_datetime, '^ *0000')
    THEN try_cast(left(ltrim(pickup_datetime, ' '), 10) AS DATE)
END AS ride_date,
strftime(ride_date, '%G-%V') AS iso_week,
concat_ws('-', year(ride_date), weekofyear(ride_date)) AS week_of_year,
strftime(ride_date, '%Y-%m') AS ride_month,
CASE
    WHEN ride_date IS NOT NULL
        AND regexp_full_match(pickup_datetime, '[\d-]{10} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC')
    THEN try_cast(left(pickup_datetime, 19) AS TIMESTAMP)
END AS pickup_time,
coalesce(pickup_longitude BETWEEN -75 AND -73 AND pickup_latitude BETWEEN 40 AND 42, false)
    AS pickup_ok,
coalesce(dropoff_longitude BETWEEN -75 AND -73 AND dropoff_latitude BETWEEN 40 AND 42, false)
    AS dropoff_ok,
pickup_ok AND dropoff_ok AS trip_ok,
has_key AND pickup_time IS NOT NULL AND fare_ok AND trip_ok AND party_ok AS is_valid,
CASE WHEN pickup_ok THEN floor(round(pickup_longitude * 1e6) / 10000)::INT END AS from_x,
CASE WHEN pickup_ok THEN floor(round(pickup_latitude * 1e6) / 10000)::INT END AS from_y,
CASE WHEN dropoff_ok THEN floor(round(dropoff_longitude * 1e6) / 10000)::INT END AS to_x,
CASE WHEN dropoff_ok THEN floor(round(dropoff_latitude * 1e6) / 10000)::INT END AS to_y,
CASE WHEN trip_ok THEN 2 * 6371 * asin(sqrt(
    pow(sin(radians(dropoff_latitude - pickup_latitude) / 2), 2)
    + cos(radians(pickup_latitude)) * cos(radians(dropoff_latitude))
        * pow(sin(radians(dropoff_longitude - pickup_longitude) / 2), 2)
)) END AS distance_km
