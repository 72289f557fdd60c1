SELECT topic, partition_no,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) FILTER (coalesce(octet_length(payload), 0) = 0) AS empty_payloads,
    messages - empty_payloads - count(DISTINCT payload) FILTER (octet_length(payload) > 0)
        AS repeated_payloads,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    make_timestamp(epoch_us(max(arrived_at))) AS last_arrival
FROM ride_messages
GROUP BY topic, partition_no
