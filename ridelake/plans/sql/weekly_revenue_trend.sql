WITH weeks AS (
    SELECT date_trunc('week', ride_date)::DATE AS monday, coalesce(sum(fare), 0) AS earned
    FROM {{silver}}
    WHERE ride_date IS NOT NULL
    GROUP BY monday
)
SELECT this.monday AS week_start, this.earned AS revenue,
    coalesce(week_ago.earned, 0) AS previous_revenue,
    coalesce(year_ago.earned, 0) AS year_ago_revenue,
    CASE WHEN round(previous_revenue, 2) <> 0 THEN revenue / previous_revenue END AS week_ratio,
    sum(this.earned) OVER (ORDER BY this.monday RANGE INTERVAL 21 DAY PRECEDING) / 4
        AS four_week_mean,
    sum(this.earned) OVER (PARTITION BY isoyear(this.monday) ORDER BY this.monday) AS year_to_date
FROM weeks AS this
LEFT JOIN weeks AS week_ago ON week_ago.monday = this.monday - 7
LEFT JOIN weeks AS year_ago ON year_ago.monday = this.monday - 364
