SELECT 'taxi-fares' AS topic, {{ride_fields}} FROM silver_rides
