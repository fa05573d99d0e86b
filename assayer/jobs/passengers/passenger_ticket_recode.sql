WITH known AS (
    SELECT ticket, embarked FROM passengers
    WHERE survived IS NOT NULL AND ticket IS NOT NULL AND embarked IS NOT NULL
), given AS (
    SELECT 'whole' AS rule_kind, ticket AS old_text, embarked FROM known
    UNION ALL
    SELECT 'prefix', left(ticket, unnest(range(1, length(ticket)))), embarked FROM known
), rules AS (
    SELECT rule_kind, old_text, first(embarked ORDER BY n DESC, embarked) AS new_text
    FROM (SELECT rule_kind, old_text, embarked, count(*) AS n FROM given GROUP BY ALL)
    GROUP BY ALL
)
SELECT passenger_id, rule_kind, old_text, new_text
FROM passengers
LEFT JOIN rules ON starts_with(ticket, old_text) AND (rule_kind = 'prefix' OR ticket = old_text)
QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY rule_kind = 'whole' DESC, length(old_text) DESC
) = 1
