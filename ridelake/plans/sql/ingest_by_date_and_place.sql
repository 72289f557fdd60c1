SELECT partition_no, msg_offset, ride_date, {{ride_fields}}
FROM {{topic}}
WHERE ride_date BETWEEN DATE '2025-03-07' AND DATE '2025-03-18'
    AND pickup_longitude BETWEEN -74.02 AND -73.93
    AND pickup_latitude BETWEEN 40.70 AND 40.80
