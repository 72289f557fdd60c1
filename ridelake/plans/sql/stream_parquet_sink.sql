SELECT {{ride_fields}}, year(seen_at)::INT AS process_year,
    month(seen_at)::INT AS process_month, day(seen_at)::INT AS process_day
FROM {{both_feeds}}
WHERE feed = 'labelled'
