SELECT feed, seen_at, {{ride_fields}} FROM {{both_feeds}}
