WITH standardised AS (
    SELECT file_name, line_no, {{standardised}}
    FROM (SELECT *, {{written_forms}} FROM {{bronze}})
),
judged AS (
    SELECT *,
        coalesce(
            key IS NOT NULL AND pickup_time IS NOT NULL AND fare_amount BETWEEN 0.01 AND 1000
                AND pickup_longitude + dropoff_longitude + passenger_count IS NOT NULL,
            false
        ) AS sound
    FROM standardised
),
ranked AS (
    SELECT *, fare_amount::VARCHAR AS fare_text,
        sound AND row_number() OVER (
            PARTITION BY key, sound ORDER BY file_name DESC, line_no DESC
        ) = 1 AS is_fact,
        CASE WHEN sound THEN fare_text::DECIMAL(18, 2)::DOUBLE END AS fare
    FROM judged
)
SELECT pickup_time::DATE AS pickup_date, count(*) AS raw_rides,
    count(*) FILTER (NOT sound) AS rejected_rides,
    count(*) FILTER (sound AND NOT is_fact) AS repeated_rides,
    count(*) FILTER (is_fact) AS total_rides, sum(fare) FILTER (is_fact) AS total_revenue,
    avg(fare) FILTER (is_fact) AS avg_ticket, avg(passenger_count) FILTER (is_fact) AS avg_passenger
FROM ranked
GROUP BY pickup_date
