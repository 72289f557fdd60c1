SELECT ride_date, {{measures}}
FROM (SELECT *, {{ride_columns}} FROM ({{current_rides}}))
GROUP BY ride_date
