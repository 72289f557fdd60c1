SELECT topic, partition_no, msg_offset, make_timestamp(epoch_us(arrived_at)) AS arrived_at,
    msg_key, payload
FROM ride_messages
WHERE topic = 'taxi-fares'
