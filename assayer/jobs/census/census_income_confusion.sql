-- uses: census_income_bayes
WITH classes AS (
    SELECT DISTINCT laplace, unnest([actual, predicted]) AS class FROM census_income_bayes
)
SELECT laplace, a.class AS actual, b.class AS predicted,
    count(*) FILTER (p.actual = a.class AND p.predicted = b.class) AS n,
    count(*) FILTER (p.actual = a.class) AS actual_total,
    count(*) FILTER (p.predicted = b.class) AS predicted_total, n / count(*) AS share
FROM classes a JOIN classes b USING (laplace) JOIN census_income_bayes p USING (laplace)
GROUP BY laplace, a.class, b.class
