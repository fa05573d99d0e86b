-- uses: census_feature_values
WITH folds AS (
    SELECT *, (ntile(5) OVER (ORDER BY line_no))::INT AS fold
    FROM (SELECT DISTINCT line_no, income FROM census_feature_values)
    QUALIFY count(*) OVER () >= 5
), cells AS (
    SELECT * FROM census_feature_values JOIN folds USING (line_no, income)
), classes AS (
    SELECT held, income AS class, count(*) AS class_rows
    FROM folds JOIN range(1, 6) r(held) ON fold <> held
    GROUP BY ALL
), counts AS (
    SELECT held, income AS class, feature, level_name, count(*) AS n
    FROM cells JOIN range(1, 6) r(held) ON fold <> held
    GROUP BY ALL
), scores AS (
    SELECT laplace, fold, line_no, income, class, any_value(class_rows) * product(coalesce(
        nullif(coalesce(n, 0) + laplace, 0) / (class_rows + laplace * levels), 0.001)) AS score
    FROM cells JOIN classes ON held = fold LEFT JOIN counts
        USING (held, class, feature, level_name),
        (VALUES (0), (1)) s(laplace)
    GROUP BY ALL
), verdicts AS (
    SELECT laplace, fold, income = first(class ORDER BY round(ln(score), 9) DESC, class) AS is_right
    FROM scores
    GROUP BY laplace, fold, line_no, income
), results AS (
    SELECT *, correct / fold_rows AS accuracy,
        avg(correct / fold_rows) OVER (PARTITION BY laplace) AS mean_accuracy
    FROM (
        SELECT laplace, fold, count(*) AS fold_rows, count(*) FILTER (is_right) AS correct
        FROM verdicts
        GROUP BY ALL
    )
)
SELECT *, laplace = first(laplace) OVER (ORDER BY round(mean_accuracy, 9) DESC, laplace) AS is_best
FROM results
