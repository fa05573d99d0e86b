-- uses: census_feature_values
WITH train AS (
    SELECT * FROM census_feature_values WHERE split = 'train'
), classes AS (
    SELECT income, count(DISTINCT line_no) AS class_rows FROM train GROUP BY ALL
), cells AS (
    SELECT *
    FROM (VALUES (0), (1)) s(laplace), classes,
        (SELECT DISTINCT feature, level_name, levels FROM census_feature_values)
)
SELECT laplace, income, feature, level_name, coalesce(seen, 0) AS n,
    class_rows / (SELECT sum(class_rows) FROM classes) AS prior,
    (n + laplace) / (class_rows + laplace * levels) AS probability
FROM cells
LEFT JOIN (SELECT income, feature, level_name, count(*) AS seen FROM train GROUP BY ALL)
    USING (income, feature, level_name)
