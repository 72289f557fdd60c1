SELECT delay_minutes,
    count(*) FILTER (delay <= delay_minutes * 60) AS counted_rides,
    count(*) FILTER (delay > delay_minutes * 60) AS missed_rides,
    missed_rides / nullif(count(delay), 0) AS missed_share,
    coalesce(sum(fare) FILTER (delay > delay_minutes * 60), 0) AS missed_revenue
FROM (SELECT unnest([15, 30, 60, 120, 360, 1440, 4320]) AS delay_minutes)
LEFT JOIN {{topic}} ON delay >= 0
GROUP BY delay_minutes
