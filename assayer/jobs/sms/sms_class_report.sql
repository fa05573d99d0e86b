-- uses: sms_spam_filter
WITH classes AS (
    SELECT laplace, class_name,
        coalesce(avg((actual = predicted)::INT) FILTER (predicted = class_name), 0)
            AS precision_score,
        coalesce(avg((actual = predicted)::INT) FILTER (actual = class_name), 0) AS recall_score,
        coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
            AS f1_score,
        count(*) FILTER (actual = class_name) AS support
    FROM sms_spam_filter
    JOIN (SELECT DISTINCT laplace, unnest([actual, predicted]) AS class_name FROM sms_spam_filter)
        USING (laplace)
    GROUP BY laplace, class_name
)
SELECT * FROM classes
UNION ALL
SELECT laplace, 'macro', avg(precision_score), avg(recall_score), avg(f1_score),
    sum(support)::BIGINT
FROM classes GROUP BY laplace
UNION ALL
SELECT laplace, 'weighted', weighted_avg(precision_score, support),
    weighted_avg(recall_score, support),
    weighted_avg(f1_score, support), sum(support)::BIGINT
FROM classes GROUP BY laplace
