-- Every message's class and its probability, without and with smoothing.
-- uses: sms_term_counts, sms_split_messages, sms_vocabulary
WITH classes AS (
    SELECT laplace, msg_type AS class, count(*) AS messages
    FROM sms_split_messages, (VALUES (0), (1)) s(laplace)
    WHERE is_train
    GROUP BY ALL
), factors AS (
    SELECT laplace, class, term,
        (if(class = 'ham', ham_messages, spam_messages) + laplace) / (messages + 2 * laplace) AS p,
        ln(if(p = 0, 0.001, p)) AS present, ln(if(p = 1, 0.001, 1 - p)) AS absent
    FROM classes, sms_vocabulary
), scores AS (
    SELECT laplace, message_id, class,
        ln(messages) + coalesce(base, 0) + coalesce(shift, 0) AS score
    FROM (SELECT * FROM sms_messages, classes)
    LEFT JOIN (SELECT laplace, class, sum(absent) AS base FROM factors GROUP BY ALL)
        USING (laplace, class)
    LEFT JOIN (
        SELECT laplace, class, message_id, sum(present - absent) AS shift
        FROM sms_term_counts JOIN factors USING (term)
        GROUP BY ALL
    ) USING (laplace, class, message_id)
)
SELECT laplace, message_id, first(class ORDER BY round(score, 9) DESC, class) AS predicted,
    1 / sum(exp(score - best)) AS probability
FROM (SELECT *, max(score) OVER (PARTITION BY laplace, message_id) AS best FROM scores)
GROUP BY ALL
