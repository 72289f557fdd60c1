SELECT week_of_year, {{measures}},
    row_number() OVER (ORDER BY {{by_revenue}}, week_of_year)::INT AS revenue_rank
FROM {{bronze}}
WHERE pickup_datetime BETWEEN '2023-01-01' AND '2025-01-01'
GROUP BY week_of_year
