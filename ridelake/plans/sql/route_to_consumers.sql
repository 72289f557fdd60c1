WITH filters AS (
    SELECT *,
        coalesce(lower(ride_side), 'pickup') AS side,
        try_cast(start_date AS DATE) AS first_date,
        try_cast(end_date AS DATE) AS last_date,
        coalesce(
            first_date::VARCHAR = start_date AND last_date::VARCHAR = end_date
            AND first_date <= last_date
            AND (area_id IS NULL OR area_name IS NOT NULL)
            AND side IN ('pickup', 'dropoff', 'either', 'both'),
            false
        ) AS accepted
    FROM consumer_filters LEFT JOIN ride_areas USING (area_id)
),
in_range AS (
    SELECT filter_id, area_id, side, fare,
        pickup_longitude BETWEEN min_longitude AND max_longitude
            AND pickup_latitude BETWEEN min_latitude AND max_latitude AS starts,
        dropoff_longitude BETWEEN min_longitude AND max_longitude
            AND dropoff_latitude BETWEEN min_latitude AND max_latitude AS ends
    FROM {{topic}} JOIN filters ON accepted AND ride_date BETWEEN first_date AND last_date
),
received AS (
    SELECT filter_id, count(*) AS rides, sum(fare) AS total_revenue
    FROM in_range
    WHERE area_id IS NULL OR CASE side
        WHEN 'pickup' THEN starts
        WHEN 'dropoff' THEN ends
        WHEN 'either' THEN starts OR ends
        ELSE starts AND ends
    END
    GROUP BY filter_id
)
SELECT filter_id, accepted, coalesce(rides, 0) AS rides, total_revenue
FROM filters LEFT JOIN received USING (filter_id)
