SELECT *, count(*) OVER own AS level_count, n = max(n) OVER own AS is_commonest,
    (sum(if(contains(level_name, 'unknown'), n, 0)) OVER own)::BIGINT AS unknown_rows
FROM (
    SELECT column_name, level_name, count(*) AS n
    FROM campaign_contacts UNPIVOT (level_name FOR column_name IN (
        job, marital, education, in_default, housing, loan, contact, contact_month, poutcome, y))
    GROUP BY ALL
)
WINDOW own AS (PARTITION BY column_name)
