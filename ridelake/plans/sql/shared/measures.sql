count(*) AS total_rides, sum(fare) AS total_revenue,
avg(fare) AS avg_ticket, avg(party) AS avg_passenger
