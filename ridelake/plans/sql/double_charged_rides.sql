WITH charges AS (SELECT * FROM {{silver}} WHERE has_key AND trip_ok)
SELECT a.key AS key_a, b.key AS key_b,
    min(abs(date_diff('second', a.pickup_time, b.pickup_time))) AS seconds_apart
FROM charges AS a
JOIN charges AS b
    USING (fare, pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude)
WHERE a.key < b.key
GROUP BY key_a, key_b
HAVING seconds_apart <= 60
