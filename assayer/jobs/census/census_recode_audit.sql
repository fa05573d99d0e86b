-- uses: census_complete_rows
WITH levels AS (
    SELECT column_name, old_level, count(*) AS n
    FROM (
        UNPIVOT (SELECT education, work_class, marital_status, country FROM census_complete_rows)
        ON education, work_class, marital_status, country INTO NAME column_name VALUE old_level
    )
    GROUP BY ALL
), recoded AS (
    SELECT levels.*, old_text,
        coalesce(new_text || substr(old_level, length(old_text) + 1), old_level) AS new_level
    FROM levels LEFT JOIN recode_rules ON rule_set = column_name
        AND starts_with(old_level, old_text)
        AND (old_level = old_text OR column_name IN ('education', 'work_class'))
), audit AS (
    SELECT column_name, old_level, new_level,
        if(old_text IS NULL, 'unmatched', 'matched') AS status, n
    FROM recoded
    UNION ALL
    SELECT rule_set, rules.old_text, new_text, 'unused', 0
    FROM recode_rules AS rules
    ANTI JOIN recoded ON rule_set = column_name AND rules.old_text = recoded.old_text
    WHERE rule_set IN ('education', 'work_class', 'marital_status', 'country')
)
SELECT *, sum(n) OVER (PARTITION BY column_name, new_level)::BIGINT AS new_level_rows FROM audit
