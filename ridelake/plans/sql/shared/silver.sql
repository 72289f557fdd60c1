(
    SELECT *, make_date(process_year, process_month, process_day) AS process_date,
        {{ride_columns}}
    FROM silver_rides
)
