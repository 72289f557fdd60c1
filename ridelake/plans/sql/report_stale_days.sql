WITH fresh AS (
    SELECT process_year, process_month, process_day, week_of_year, {{measures}},
        row_number() OVER (
            PARTITION BY process_year, process_month, process_day
            ORDER BY {{by_revenue}}, week_of_year
        )::INT AS revenue_rank
    FROM {{silver}}
    GROUP BY process_year, process_month, process_day, week_of_year
),
reported AS (
    SELECT process_year, process_month, process_day, week_of_year,
        sum(total_rides) AS rides, sum(total_revenue) AS revenue,
        [min(avg_ticket), max(avg_ticket)] AS tickets,
        [min(avg_passenger), max(avg_passenger)] AS parties
    FROM gold_reports
    GROUP BY ALL
),
stale AS (
    SELECT DISTINCT process_year, process_month, process_day
    FROM fresh FULL JOIN reported USING (process_year, process_month, process_day, week_of_year)
    WHERE rides IS DISTINCT FROM total_rides
        OR [revenue IS NULL, tickets[1] IS NULL, parties[1] IS NULL]
            <> [total_revenue IS NULL, avg_ticket IS NULL, avg_passenger IS NULL]
        OR abs(revenue - total_revenue) > 0.005 + 1e-12 * abs(total_revenue)
        OR greatest(tickets[1] - avg_ticket, avg_ticket - tickets[2]) > 1e-9 + 1e-12 * abs(avg_ticket)
        OR greatest(parties[1] - avg_passenger, avg_passenger - parties[2])
            > 1e-9 + 1e-12 * abs(avg_passenger)
)
SELECT *, true AS caught_up
FROM fresh SEMI JOIN stale USING (process_year, process_month, process_day)
UNION ALL BY NAME
SELECT *, false AS caught_up
FROM gold_reports ANTI JOIN stale USING (process_year, process_month, process_day)
