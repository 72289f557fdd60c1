SELECT coalesce(quarter, 'ALL') AS ride_quarter, coalesce(kind, 'ALL') AS day_type,
    coalesce(place, 'ALL') AS pickup_location, {{measures}}
FROM (
    SELECT strftime(pickup_time, '%Y-Q') || quarter(pickup_time) AS quarter,
        CASE WHEN isodow(pickup_time) > 5 THEN 'weekend' ELSE 'weekday' END AS kind,
        from_x || '_' || from_y AS place,
        fare_amount::VARCHAR::DECIMAL(18, 2)::DOUBLE AS fare,
        party
    FROM {{clean}}
)
GROUP BY CUBE (quarter, kind, place)
HAVING count(*) > 0
