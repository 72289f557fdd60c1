SELECT partition_no, msg_offset, {{ride_fields}}, year(arrived_at)::INT AS process_year,
    month(arrived_at)::INT AS process_month, day(arrived_at)::INT AS process_day
FROM {{topic}}
