-- uses: passenger_known_values, passenger_bands
WITH coded AS (
    SELECT passenger_id, b.pclass, list_position(['male', 'female'], b.sex) - 1 AS sex,
        list_position(['Q', 'S', 'C'], b.embarked) AS embarked,
        list_position(['Mr', 'Miss', 'Mrs', 'Rank', 'Royal'], title) AS title,
        if(deck = 'T', 8, list_position(['A', 'B', 'C', 'D', 'E', 'F', 'G', 'U'], deck)) AS deck,
        list_position(['4.Kid', '3.Young', '2.Adult', '1.Senior'], age_band) * b.pclass
            AS age_class,
        (b.total_family - avg(k.total_family) OVER ()) / nullif(stddev(k.total_family) OVER (), 0)
            AS family_z,
        (b.age - avg(k.age) OVER ()) / nullif(stddev(k.age) OVER (), 0) AS age_z,
        (k.fare - avg(k.fare) OVER ()) / nullif(stddev(k.fare) OVER (), 0) AS fare_z
    FROM passenger_bands b JOIN passenger_known_values k USING (passenger_id)
)
SELECT coalesce(COLUMNS(*), 0), c.sex + c.embarked + c.title + c.deck + c.age_class IS NULL
    AS has_unlisted
FROM coded c
