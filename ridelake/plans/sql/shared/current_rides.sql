WITH landed AS (
    SELECT {{ride_fields}}, process_date
    FROM {{silver}}
    WHERE has_key
    QUALIFY row_number() OVER (
        PARTITION BY key
        ORDER BY process_date DESC, fare_amount DESC NULLS LAST, pickup_datetime DESC NULLS LAST,
            pickup_longitude DESC NULLS LAST, pickup_latitude DESC NULLS LAST,
            dropoff_longitude DESC NULLS LAST, dropoff_latitude DESC NULLS LAST,
            passenger_count DESC NULLS LAST
    ) = 1
),
sent AS (
    SELECT {{ride_fields}}, arrived_at::DATE AS process_date
    FROM {{topic}}
    WHERE has_key
    QUALIFY row_number() OVER (
        PARTITION BY key ORDER BY arrived_at DESC, partition_no DESC, msg_offset DESC
    ) = 1
)
SELECT *, 'kept' AS outcome FROM landed ANTI JOIN sent USING (key)
UNION ALL
SELECT *, 'updated' FROM sent SEMI JOIN landed USING (key)
UNION ALL
SELECT *, 'inserted' FROM sent ANTI JOIN landed USING (key)
