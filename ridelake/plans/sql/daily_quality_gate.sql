SELECT process_date,
    count(*) AS row_count,
    count(*) FILTER (NOT has_key) AS missing_key,
    count(*) FILTER (pickup_time IS NULL) AS bad_time,
    count(*) FILTER (NOT fare_ok) AS bad_fare,
    count(*) FILTER (NOT pickup_ok) AS bad_pickup,
    count(*) FILTER (NOT dropoff_ok) AS bad_dropoff,
    count(*) FILTER (NOT party_ok) AS bad_passengers,
    count(*) FILTER (NOT is_valid) AS bad_rows,
    bad_rows * 10 <= row_count AS passed
FROM {{silver}}
GROUP BY process_date
