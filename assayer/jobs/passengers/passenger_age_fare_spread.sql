-- uses: passenger_bands
SELECT chart, facet, level_name, survived, count(*) AS n, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q1, median(x) AS median, quantile_cont(x, 0.75) AS q3,
        max(x) AS max_value
FROM (
    SELECT 'fare_by_family', age_band, family_band, survived, fare FROM passenger_bands
    UNION ALL SELECT 'age_by_class', sex, pclass::VARCHAR, survived, age FROM passenger_bands
    UNION ALL SELECT 'age_by_title', sex, title, survived, age FROM passenger_bands
) points(chart, facet, level_name, survived, x)
WHERE survived IS NOT NULL AND x IS NOT NULL
GROUP BY ALL
