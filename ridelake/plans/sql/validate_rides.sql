SELECT {{ride_fields}}, process_year, process_month, process_day,
    concat_ws(',',
        CASE WHEN NOT has_key THEN 'missing_key' END,
        CASE WHEN pickup_time IS NULL THEN 'bad_time' END,
        CASE WHEN NOT fare_ok THEN 'bad_fare' END,
        CASE WHEN NOT pickup_ok THEN 'bad_pickup' END,
        CASE WHEN NOT dropoff_ok THEN 'bad_dropoff' END,
        CASE WHEN NOT party_ok THEN 'bad_passengers' END
    ) AS broken_rules,
    is_valid
FROM {{silver}}
