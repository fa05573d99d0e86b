-- uses: census_complete_rows
WITH classes AS (
    SELECT income, count(*) AS class_rows FROM census_complete_rows GROUP BY ALL
), numbers AS (
    SELECT feature, x, income, count(*) AS n
    FROM census_complete_rows UNPIVOT (
        x FOR feature IN (age, fnlwgt, education_num, capital_gain, capital_loss, hours_per_week))
    GROUP BY ALL
), running AS (
    SELECT feature, x, class_rows,
        sum(coalesce(n, 0)) OVER (PARTITION BY feature, income ORDER BY x) AS at_most
    FROM (SELECT * FROM (SELECT DISTINCT feature, x FROM numbers), classes)
    LEFT JOIN numbers USING (feature, x, income)
    QUALIFY x < max(x) OVER (PARTITION BY feature)
), cells AS (
    SELECT feature, x AS threshold, 'left' AS branch, at_most AS n FROM running
    UNION ALL SELECT feature, x, 'right', class_rows - at_most FROM running
    UNION ALL SELECT feature, NULL, branch, count(*)
    FROM census_complete_rows UNPIVOT (branch FOR feature IN (
        work_class, education, marital_status, occupation, relationship, race, sex, country))
    GROUP BY feature, branch, income
)
SELECT feature, threshold, count(*) AS branches, sum(total * impurity) / sum(total) AS gini,
    sum(total - commonest) / sum(total) AS error_rate
FROM (
    SELECT feature, threshold, branch, sum(n) AS total, max(n) AS commonest,
        1 - sum(n * n) / sum(n) ** 2 AS impurity
    FROM cells
    GROUP BY ALL
)
GROUP BY ALL
