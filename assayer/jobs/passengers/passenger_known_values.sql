-- The passengers with NaN as null, their family size and the title as their name spells it.
SELECT * REPLACE (if(isnan(age), NULL, age) AS age, if(isnan(fare), NULL, fare) AS fare),
    sibsp + parch + 1 AS total_family,
    string_split(string_split(full_name, ', ')[-1], '.')[1] AS raw_title,
    (SELECT embarked FROM passengers WHERE embarked IS NOT NULL
        GROUP BY embarked ORDER BY count(*) DESC, embarked LIMIT 1) AS commonest_port
FROM passengers
