-- Every feature in long form as a number: its own value, or its level's place in sorted order.
-- uses: passenger_features
SELECT passenger_id, survived, feature,
    if(level IS NULL, NULL, dense_rank() OVER (PARTITION BY feature ORDER BY level))::DOUBLE AS code
FROM passenger_features UNPIVOT INCLUDE NULLS (
    level FOR feature IN (sex, cabin, embarked, family_size, title, social_class, age_group))
UNION ALL
SELECT passenger_id, survived, 'pclass', dense_rank() OVER (ORDER BY pclass) FROM passenger_features
UNION ALL
SELECT passenger_id, survived, 'fare_per_head', fare_per_head FROM passenger_features
