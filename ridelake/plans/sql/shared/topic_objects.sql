(
    SELECT partition_no, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at, payload,
        decode(payload, 'replace') AS decoded,
        CASE WHEN encode(decoded) = payload AND try(json_type(decoded)) = 'OBJECT' THEN decoded END
            AS doc
    FROM ride_messages
    WHERE topic = 'taxi-fares'
)
