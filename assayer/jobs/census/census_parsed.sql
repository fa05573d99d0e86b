WITH fields AS (
    SELECT line_no,
        [if(trim(x, ' ' || chr(9)) IN ('', '?', 'NA'), NULL, trim(x, ' ' || chr(9)))
            FOR x IN string_split(raw_line, ',')] AS f
    FROM census_lines
)
SELECT line_no, f[1]::INT AS age, f[2] AS work_class, f[3]::INT AS fnlwgt, f[4] AS education,
    f[5]::INT AS education_num, f[6] AS marital_status, f[7] AS occupation, f[8] AS relationship,
    f[9] AS race, f[10] AS sex, f[11]::INT AS capital_gain, f[12]::INT AS capital_loss,
    f[13]::INT AS hours_per_week, f[14] AS country, f[15] AS income
FROM fields
WHERE len(f) = 15 AND list_bool_and(
    [f[i] IS NULL OR regexp_full_match(f[i], '-?[0-9]{1,9}') FOR i IN [1, 3, 5, 11, 12, 13]])
