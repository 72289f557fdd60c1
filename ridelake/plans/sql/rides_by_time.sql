SELECT pickup_time::DATE AS pickup_date, {{measures}} FROM {{silver}} GROUP BY ALL
