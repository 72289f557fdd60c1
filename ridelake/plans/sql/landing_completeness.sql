SELECT greatest(process_date - ride_date, 0)::INT AS days_late,
    count(*) AS rides, sum(fare) AS total_revenue,
    sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS landed_share
FROM {{silver}}
WHERE ride_date IS NOT NULL
GROUP BY days_late
