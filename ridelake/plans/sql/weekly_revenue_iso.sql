SELECT iso_week, {{measures}},
    row_number() OVER (ORDER BY {{by_revenue}}, iso_week NULLS LAST)::INT AS revenue_rank
FROM {{silver}}
GROUP BY iso_week
