SELECT week_of_year, {{measures}},
    row_number() OVER (ORDER BY {{by_revenue}}, week_of_year)::INT AS revenue_rank
FROM {{silver}}
WHERE process_date = DATE '2025-02-03'
GROUP BY week_of_year
