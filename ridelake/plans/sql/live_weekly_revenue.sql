SELECT iso_week, {{measures}} FROM {{topic}} GROUP BY iso_week
