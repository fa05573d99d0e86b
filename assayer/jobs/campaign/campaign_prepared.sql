WITH coded AS (
    SELECT * EXCLUDE (poutcome) REPLACE (
        CASE job WHEN 'entrepreneur' THEN 'self-employed' WHEN 'admin.' THEN 'management'
            WHEN 'technician' THEN 'blue-collar' WHEN 'housemaid' THEN 'services'
            ELSE nullif(job, 'unknown') END AS job,
        list_position(['divorced', 'single', 'married'], marital) - 1 AS marital,
        list_position(['no', 'yes'], in_default) - 1 AS in_default,
        list_position(['no', 'yes'], housing) - 1 AS housing,
        list_position(['no', 'yes'], loan) - 1 AS loan,
        list_position(['no', 'yes'], y) - 1 AS y,
        list_position(['jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov',
            'dec'], contact_month) AS contact_month)
    FROM campaign_contacts
    WHERE education IN ('unknown', 'primary', 'secondary', 'tertiary')
        AND contact IN ('unknown', 'telephone', 'cellular')
), valid AS (
    SELECT * FROM coded WHERE COLUMNS(*) IS NOT NULL
), extremes AS (
    SELECT contact_id, quantile_cont(x, [0.25, 0.75]) OVER (PARTITION BY measure) AS q
    FROM valid UNPIVOT (x FOR measure IN (pdays, previous, campaign))
    QUALIFY x < q[1] - 1.5 * (q[2] - q[1]) OR x > q[2] + 1.5 * (q[2] - q[1])
), kept AS (
    SELECT * FROM valid
    WHERE contact_id NOT IN (SELECT contact_id FROM extremes GROUP BY ALL HAVING count(*) = 3)
), filled AS (
    SELECT * REPLACE (
        coalesce(nullif(education, 'unknown'), (SELECT education FROM kept GROUP BY education
            ORDER BY education = 'unknown', count(*) DESC, education LIMIT 1)) AS education,
        coalesce(nullif(contact, 'unknown'), (SELECT contact FROM kept GROUP BY contact
            ORDER BY contact = 'unknown', count(*) DESC, contact LIMIT 1)) AS contact)
    FROM kept
)
SELECT contact_id, age, (dense_rank() OVER (ORDER BY f.job))::INT AS job, marital,
    list_position(['unknown', 'primary', 'secondary', 'tertiary'], education) - 1 AS education,
    in_default,
    (balance >= 0)::INT + (balance >= 1000)::INT + (balance >= 5000)::INT AS balance_group,
    housing, loan, list_position(['unknown', 'telephone', 'cellular'], contact) - 1 AS contact,
    contact_day, contact_month, duration, campaign, pdays, previous, y
FROM filled f
