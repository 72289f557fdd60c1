SELECT key, pickup_datetime, week_of_year, iso_week FROM {{silver}}
