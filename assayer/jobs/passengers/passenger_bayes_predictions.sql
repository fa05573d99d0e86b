-- uses: passenger_features
WITH people AS (
    SELECT * REPLACE (pclass::VARCHAR AS pclass),
        CASE WHEN survived IS NULL THEN 'unlabelled'
            WHEN count(survived) OVER (ORDER BY passenger_id)
                <= 599 * count(survived) OVER () // 891
            THEN 'train' ELSE 'holdout' END AS split
    FROM passenger_features
), cells AS (
    SELECT *, count(DISTINCT level) OVER (PARTITION BY feature) AS levels
    FROM people UNPIVOT (level FOR feature IN (pclass, sex, cabin, embarked, family_size, title,
        age_group))
), classes AS (
    SELECT survived AS class, count(*) AS class_rows, avg(fare_per_head) AS mean,
        if(min(coalesce(stddev(fare_per_head), 0)) OVER () > 0, stddev(fare_per_head), NULL)
            AS deviation
    FROM people
    WHERE split = 'train'
    GROUP BY survived
), counts AS (
    SELECT survived AS class, feature, level, count(*) AS n FROM cells WHERE split = 'train'
        GROUP BY ALL
), scores AS (
    SELECT passenger_id, class, sum(ln((coalesce(n, 0) + 1) / (class_rows + levels))) + any_value(
        ln(class_rows) - coalesce(((fare_per_head - mean) / deviation) ** 2 / 2 + ln(deviation), 0)
    ) AS score
    FROM (SELECT * FROM cells, classes) LEFT JOIN counts USING (class, feature, level)
    GROUP BY ALL
)
SELECT passenger_id, split, first(class ORDER BY round(score, 9) DESC, class) AS predicted,
    1 / sum(exp(score - best)) AS probability
FROM people
LEFT JOIN (SELECT *, max(score) OVER (PARTITION BY passenger_id) AS best FROM scores)
    USING (passenger_id)
GROUP BY ALL
