(
    SELECT *, {{json_fields}}
    FROM (
        SELECT *, list_transform(doc ->> {{number_names}}, {{readable_number}}) AS numbers
        FROM (
            SELECT 'topic' AS feed, arrived_at AS seen_at, partition_no, msg_offset, doc
            FROM {{topic_objects}}
            UNION ALL
            SELECT 'labelled', make_timestamp(epoch_us(received_at)), NULL, NULL,
                CASE WHEN try(json_type(payload)) = 'OBJECT' THEN payload END
            FROM labelled_events
            WHERE event_type = 'taxi_event'
        )
        WHERE doc IS NOT NULL
    )
)
