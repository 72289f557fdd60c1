SELECT date_trunc('week', ride_date)::DATE AS week_start,
    row_number() OVER (
        PARTITION BY week_start ORDER BY round(sum(fare), 2) DESC, from_x, from_y
    )::INT AS revenue_rank,
    from_x AS cell_x, from_y AS cell_y, count(*) AS rides, sum(fare) AS revenue
FROM {{silver}}
WHERE ride_date IS NOT NULL AND pickup_ok AND fare IS NOT NULL
GROUP BY week_start, from_x, from_y
QUALIFY revenue_rank <= 5
