SELECT time_bucket(INTERVAL 15 MINUTE, pickup_time) - to_minutes(earlier) AS window_start,
    from_x AS cell_x, from_y AS cell_y, count(*) AS pickups, sum(fare) AS revenue
FROM (SELECT *, unnest([0, 15, 30, 45]) AS earlier FROM {{topic}})
WHERE pickup_ok AND delay BETWEEN 0 AND 7200
GROUP BY ALL
