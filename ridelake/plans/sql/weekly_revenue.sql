SELECT week_of_year, {{measures}} FROM {{silver}} GROUP BY week_of_year
