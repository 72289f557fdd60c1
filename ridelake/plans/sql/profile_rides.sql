WITH numbers AS (
    SELECT column_name, value, CASE WHEN isfinite(value) THEN value END AS number
    FROM silver_rides UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        fare_amount, pickup_longitude, pickup_latitude,
        dropoff_longitude, dropoff_latitude, passenger_count
    ))
),
texts AS (
    SELECT column_name, text
    FROM silver_rides UNPIVOT INCLUDE NULLS (text FOR column_name IN (key, pickup_datetime))
)
SELECT names.column_name,
    count(cells.column_name) AS row_count,
    row_count - count(value) - count(text) AS null_count,
    count(value) - count(number) AS non_finite,
    count(DISTINCT number) + count(DISTINCT text) AS distinct_values,
    min(number) AS min_number, max(number) AS max_number,
    avg(number) AS mean, stddev_samp(number) AS std_dev,
    min(text) AS min_text, max(text) AS max_text
FROM (SELECT unnest(['key', 'pickup_datetime'] || {{number_names}}) AS column_name) AS names
LEFT JOIN (FROM numbers UNION ALL BY NAME FROM texts) AS cells USING (column_name)
GROUP BY names.column_name
