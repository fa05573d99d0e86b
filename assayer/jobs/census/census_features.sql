-- uses: census_complete_rows
SELECT line_no, row_no, split,
    CASE WHEN age <= 18 THEN 'Youth' WHEN age <= 25 THEN 'YoungAdult' WHEN age <= 60 THEN 'Adult'
        ELSE 'SeniorAdult' END AS age_group,
    coalesce(w.new_text || substr(work_class, length(w.old_text) + 1), work_class) AS work_class,
    coalesce(e.new_text || substr(education, length(e.old_text) + 1), education) AS education,
    coalesce(m.new_text, marital_status) AS marital_status, occupation, relationship, race, sex,
    CASE WHEN hours_per_week <= 20 THEN 'LOOSE' WHEN hours_per_week <= 40 THEN 'NORMAL'
        WHEN hours_per_week <= 60 THEN 'OVERTIME' ELSE 'INSANE' END AS hours_band,
    coalesce(c.new_text, country) AS country,
    CASE WHEN capital_gain > 0 THEN 'Gain' WHEN capital_loss > 0 THEN 'Loss'
        ELSE 'None' END AS investment,
    income
FROM census_complete_rows
LEFT JOIN recode_rules w ON w.rule_set = 'work_class' AND starts_with(work_class, w.old_text)
LEFT JOIN recode_rules e ON e.rule_set = 'education' AND starts_with(education, e.old_text)
LEFT JOIN recode_rules m ON m.rule_set = 'marital_status' AND marital_status = m.old_text
LEFT JOIN recode_rules c ON c.rule_set = 'country' AND country = c.old_text
