SELECT {{ride_fields}} FROM {{silver}} WHERE process_date = DATE '2025-02-03'
