-- uses: sms_message_scores, sms_split_messages
SELECT laplace, message_id, msg_type AS actual, predicted, probability
FROM sms_message_scores JOIN sms_split_messages USING (message_id)
WHERE NOT is_train
