SELECT iso_week,
    count(*) FILTER (NOT added) AS reported_rides,
    count(*) FILTER (added) AS added_rides,
    coalesce(sum(fare) FILTER (NOT added), 0) AS reported_revenue,
    coalesce(sum(fare) FILTER (added), 0) AS added_revenue,
    (max(process_date - ride_date) FILTER (added))::INT AS max_delay_days
FROM (SELECT *, process_date > DATE '2025-02-16' AS added FROM {{silver}})
WHERE iso_week IS NOT NULL
GROUP BY iso_week
HAVING added_rides > 0
