SELECT process_year, process_month, process_day, week_of_year, {{measures}},
    row_number() OVER (
        PARTITION BY process_year, process_month, process_day ORDER BY {{by_revenue}}, week_of_year
    )::INT AS revenue_rank
FROM {{silver}}
GROUP BY process_year, process_month, process_day, week_of_year
