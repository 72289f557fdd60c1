WITH daily AS (
    SELECT from_x AS cell_x, from_y AS cell_y, ride_date, count(*) AS pickups
    FROM {{silver}}
    WHERE ride_date IS NOT NULL AND pickup_ok
    GROUP BY ALL
)
SELECT this.cell_x, this.cell_y, this.ride_date, this.pickups,
    avg(coalesce(earlier.pickups, 0)) AS baseline
FROM (SELECT *, ride_date - unnest([7, 14, 21, 28]) AS compared FROM daily) AS this
LEFT JOIN daily AS earlier
    ON (earlier.cell_x, earlier.cell_y, earlier.ride_date) = (this.cell_x, this.cell_y, compared)
WHERE compared IN (SELECT ride_date FROM daily) AND this.pickups >= 5
GROUP BY ALL
HAVING this.pickups > 3 * baseline
