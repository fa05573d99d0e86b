-- uses: census_feature_values, census_bayes_model
SELECT laplace, line_no, actual, first(class ORDER BY round(ln(score), 9) DESC, class) AS predicted,
    max(score) / sum(score) AS probability
FROM (
    SELECT laplace, line_no, v.income AS actual, m.income AS class,
        any_value(prior) * product(if(probability = 0, 0.001, probability)) AS score
    FROM census_feature_values v JOIN census_bayes_model m USING (feature, level_name)
    WHERE split = 'test'
    GROUP BY ALL
)
GROUP BY ALL
