-- uses: passenger_known_values
WITH titled AS (
    SELECT *, trim(regexp_extract(full_name, '^[^,]*,([^,.]*)', 1), ' ') AS word,
        CASE WHEN word IN ('Lady', 'the Countess', 'Sir', 'Jonkheer', 'Master') THEN 'Royal'
            WHEN word IN ('Capt', 'Col', 'Dr', 'Major', 'Rev') THEN 'Rank'
            WHEN word IN ('Miss', 'Mlle', 'Ms') THEN 'Miss'
            WHEN word IN ('Mrs', 'Mme', 'Dona') THEN 'Mrs'
            WHEN word IN ('Mr', 'Don') THEN 'Mr' ELSE 'Other' END AS title
    FROM passenger_known_values
), filled AS (
    SELECT * REPLACE (coalesce(fare, avg(fare) OVER ()) AS fare,
        coalesce(age, median(age) OVER (PARTITION BY sex, pclass, title)) AS age)
    FROM titled
)
SELECT passenger_id, survived, pclass, sex, coalesce(embarked, commonest_port) AS embarked, fare,
    age,
    total_family, title, coalesce(nullif(left(cabin, 1), ''), 'U') AS deck,
    CASE WHEN total_family = 1 THEN '1.Loner' WHEN total_family <= 3 THEN '2.Small'
        ELSE '3.Big' END AS family_band,
    CASE WHEN fare <= 8 THEN '4.Cheap' WHEN fare <= 33 THEN '3.Regular'
        WHEN fare <= 150 THEN '2.Expensive' WHEN fare > 150 THEN '1.Extra' END AS fare_band,
    CASE WHEN age <= 10 THEN '4.Kid' WHEN age <= 18 THEN '3.Young' WHEN age <= 50 THEN '2.Adult'
        WHEN age > 50 THEN '1.Senior' END AS age_band
FROM filled
