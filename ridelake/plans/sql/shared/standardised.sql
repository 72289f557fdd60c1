nullif(trim(key, ' '), '') AS key,
    CASE
        WHEN contains(written, '0000') THEN NULL
        WHEN form IN ('9999-99-99 99:99:99', '9999-99-99 99:99:99 UTC')
        THEN try_strptime(left(written, 19), '%Y-%m-%d %H:%M:%S')
        WHEN form = '9999-99-99T99:99:99Z' THEN try_strptime(written, '%Y-%m-%dT%H:%M:%SZ')
        WHEN form IN ('9999-99-99T99:99:99-99:99', '9999-99-99T99:99:99+99:99')
        THEN make_timestamp(epoch_us(try_strptime(written, '%Y-%m-%dT%H:%M:%S%z')))
        WHEN form = '99/99/9999 99:99:99' THEN try_strptime(written, '%m/%d/%Y %H:%M:%S')
        WHEN form = '9999-99-99' THEN try_strptime(written, '%Y-%m-%d')
    END AS pickup_time,
    fare AS fare_amount,
    CASE WHEN pickup_ok THEN start[1] WHEN turn_start THEN start[2] END AS pickup_longitude,
    CASE WHEN pickup_ok THEN start[2] WHEN turn_start THEN start[1] END AS pickup_latitude,
    CASE WHEN dropoff_ok THEN finish[1] WHEN turn_finish THEN finish[2] END AS dropoff_longitude,
    CASE WHEN dropoff_ok THEN finish[2] WHEN turn_finish THEN finish[1] END AS dropoff_latitude,
    CASE WHEN party_ok THEN passenger_count::INT END AS passenger_count,
    turn_start OR turn_finish AS swapped
