-- uses: sms_term_counts, sms_split_messages
SELECT term, sum(n)::BIGINT AS total, count(*) FILTER (msg_type = 'ham') AS ham_messages,
    count(*) FILTER (msg_type = 'spam') AS spam_messages
FROM sms_term_counts JOIN sms_split_messages USING (message_id)
WHERE is_train
GROUP BY term
HAVING total >= 5
