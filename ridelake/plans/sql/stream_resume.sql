SELECT partition_no, count(*) AS messages, max(msg_offset) AS last_offset
FROM ride_messages
WHERE topic = 'taxi-fares'
GROUP BY partition_no
