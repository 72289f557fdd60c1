(
    SELECT * FROM {{silver}}
    WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY key ORDER BY (process_date, {{ride_fields}}) DESC) = 1
)
