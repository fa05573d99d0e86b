-- The labelled messages, split in id order.
SELECT message_id, msg_type,
    row_number() OVER (ORDER BY message_id) <= 4169 * count(*) OVER () // 5559 AS is_train
FROM sms_messages
WHERE msg_type IN ('ham', 'spam')
