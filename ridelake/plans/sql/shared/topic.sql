(
    SELECT *,
        {{ride_columns}},
        (epoch_us(arrived_at) - epoch_us(pickup_time)) / 1e6 AS delay
    FROM (
        SELECT *, {{json_fields}}
        FROM (
            SELECT *, list_transform({{number_names}}, lambda name: CASE
                WHEN json_type(doc, name) IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                    OR (doc ->> name) IN ('NaN', 'Infinity', '-Infinity')
                THEN try_cast(doc ->> name AS DOUBLE)
            END) AS numbers
            FROM {{topic_objects}}
        )
    )
)
