-- uses: passenger_bands
SELECT feature, level_name, count(*) AS n, avg(survived) AS rate,
    rate - 1.96 * stddev(survived) / sqrt(n) AS ci_low,
    rate + 1.96 * stddev(survived) / sqrt(n) AS ci_high
FROM (SELECT * REPLACE (pclass::VARCHAR AS pclass) FROM passenger_bands WHERE survived IS NOT NULL)
UNPIVOT INCLUDE NULLS (
    level_name FOR feature IN (sex, age_band, fare_band, pclass, embarked, family_band, title))
GROUP BY feature, level_name
