SELECT *,
    rides / sum(rides) OVER (PARTITION BY passengers) AS share,
    sum(rides) OVER (PARTITION BY passengers ORDER BY fare_bin)
        / sum(rides) OVER (PARTITION BY passengers) AS cumulative_share
FROM (
    SELECT CASE WHEN party_ok THEN party::INT ELSE 0 END AS passengers,
        CASE WHEN fare < 0 THEN -1 WHEN fare >= 100 THEN 40 ELSE floor(fare / 2.5)::INT END
            AS fare_bin,
        count(*) AS rides
    FROM {{silver}}
    WHERE fare IS NOT NULL
    GROUP BY ALL
)
