WITH keyed AS (
    SELECT *, CASE WHEN isfinite(fare_amount) THEN fare_amount END AS fare
    FROM {{both_feeds}}
    WHERE trim(key, ' ') <> ''
)
SELECT event.key, event.seen_at AS received_at, event.fare AS feed_fare,
    message.partition_no, message.msg_offset, message.fare AS topic_fare,
    CASE
        WHEN message.key IS NULL THEN 'unmatched'
        WHEN event.fare IS NOT DISTINCT FROM message.fare THEN 'agree'
        ELSE 'differ'
    END AS status
FROM (SELECT * FROM keyed WHERE feed = 'labelled') AS event
LEFT JOIN (SELECT * FROM keyed WHERE feed = 'topic') AS message
    ON event.key = message.key
    AND abs(epoch_us(event.seen_at) - epoch_us(message.seen_at)) <= 600 * 1000000
