-- uses: sms_term_counts
SELECT *, row_number() OVER (PARTITION BY scope ORDER BY total DESC, term) AS place
FROM (
    SELECT 'all' AS scope, term, sum(n)::BIGINT AS total FROM sms_term_counts GROUP BY term
    UNION ALL
    SELECT msg_type, term, sum(n)::BIGINT
    FROM sms_term_counts JOIN sms_messages USING (message_id)
    WHERE msg_type IN ('ham', 'spam')
    GROUP BY ALL
)
QUALIFY if(scope = 'all', total >= 40, place <= 40)
