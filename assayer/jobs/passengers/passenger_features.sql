-- uses: passenger_known_values
WITH titled AS (
    SELECT *, CASE WHEN raw_title IN ('Mlle', 'Ms') THEN 'Miss' WHEN raw_title = 'Mme' THEN 'Mrs'
        WHEN raw_title IN ('Mr', 'Mrs', 'Miss', 'Master') THEN raw_title
            ELSE 'RareTitle' END AS title
    FROM passenger_known_values
), filled AS (
    SELECT * REPLACE (
        coalesce(fare, median(if(pclass = 3 AND embarked = 'S', fare, NULL)) OVER ()) AS fare,
        coalesce(age, median(age) OVER (PARTITION BY sex, pclass, title), median(age) OVER ())
            AS age)
    FROM titled
)
SELECT passenger_id, survived, pclass, sex, if(cabin IS NULL, 'UNASSIGNED', 'ASSIGNED') AS cabin,
    coalesce(embarked, commonest_port) AS embarked,
    CASE WHEN total_family = 1 THEN 'single' WHEN total_family <= 4 THEN 'small'
        ELSE 'large' END AS family_size,
    round_even(fare / total_family, 0) AS fare_per_head, fare_per_head = 0 AS pay_no_fare, title,
    CASE WHEN raw_title IN ('Lady', 'the Countess', 'Sir', 'Jonkheer', 'Master') THEN 'royal'
        WHEN raw_title IN ('Capt', 'Col', 'Dr', 'Major', 'Rev') THEN 'rank'
        ELSE 'commoner' END AS social_class,
    age,
    CASE WHEN age < 12 THEN 'YoungChildren' WHEN age < 21 THEN 'ChildrenAndYoungAdult'
        WHEN age < 30 THEN 'Adult' WHEN age < 50 THEN 'MiddleAgedAdult'
        WHEN age >= 50 THEN 'SeniorAdult' END AS age_group
FROM filled
