-- uses: census_income_bayes
WITH sides AS (
    SELECT laplace, (actual = '>50K')::INT AS a, (predicted = '>50K')::INT AS p
    FROM census_income_bayes
)
SELECT laplace, count(*) FILTER (a = 1 AND p = 1) AS tp, count(*) FILTER (a = 1 AND p = 0) AS fn,
    count(*) FILTER (a = 0 AND p = 1) AS fp, count(*) FILTER (a = 0 AND p = 0) AS tn,
    avg((a = p)::INT) AS accuracy, greatest(avg(a), 1 - avg(a)) AS baseline,
    avg(p) FILTER (a = 1) AS sensitivity, avg(1 - p) FILTER (a = 0) AS specificity,
    avg(a) FILTER (p = 1) AS ppv, avg(1 - a) FILTER (p = 0) AS npv,
    1 - (1 - accuracy) / nullif(avg(a) * avg(1 - p) + avg(1 - a) * avg(p), 0) AS kappa,
    coalesce(nullif(corr(a, p), 'NaN'::DOUBLE), 0) AS mcc
FROM sides
GROUP BY laplace
