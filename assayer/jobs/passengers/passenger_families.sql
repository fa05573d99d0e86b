SELECT surname || '_' || stated_size AS family_key, *,
    count(DISTINCT surname) OVER () AS surname_count
FROM (
    SELECT trim(regexp_extract(full_name, '^[^,.]*'), ' ') AS surname,
        sibsp + parch + 1 AS stated_size,
        count(*) AS members, count(survived) AS labelled,
            count(*) FILTER (survived = 1) AS survivors
    FROM passengers
    GROUP BY ALL
)
