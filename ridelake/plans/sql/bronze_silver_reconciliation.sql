WITH sent AS (
    SELECT key, count(*) AS bronze_rows, min(file_name) AS first_file
    FROM {{bronze}}
    WHERE has_key
    GROUP BY key
),
landed AS (SELECT key, count(*) AS copies FROM silver_rides GROUP BY key)
SELECT key, bronze_rows, coalesce(copies, 0) AS silver_rows,
    CASE
        WHEN silver_rows = 0 THEN 'lost'
        WHEN silver_rows < bronze_rows THEN 'short'
        ELSE 'multiplied'
    END AS status,
    first_file
FROM sent LEFT JOIN landed USING (key)
WHERE bronze_rows <> silver_rows
