WITH rides AS (
    SELECT ride_date, from_x, from_y, to_x, to_y, false AS is_new FROM {{silver}}
    UNION ALL
    SELECT ride_date, from_x, from_y, to_x, to_y, true FROM {{topic}}
)
SELECT location, min(ride_date) AS first_date, max(ride_date) AS last_date, count(*) AS visits,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS outcome
FROM (SELECT *, unnest([from_x || '_' || from_y, to_x || '_' || to_y]) AS location FROM rides)
WHERE location IS NOT NULL AND ride_date IS NOT NULL
GROUP BY location
