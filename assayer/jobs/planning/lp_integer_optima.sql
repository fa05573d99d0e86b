-- Tries every plan, fixing one more variable in each step.
WITH RECURSIVE choices AS (
    SELECT model_id, place, v.profit, unnest(range(v.int_max + 1)) AS x,
        [coalesce(list_sum([t.coef FOR t IN c.terms IF t.var_name = v.var_name]), 0) FOR c IN cons]
            AS coefs
    FROM (SELECT *, unnest(vars) AS v, generate_subscripts(vars, 1) AS place FROM lp_models)
), plans(model_id, chosen, earned, room) AS (
    SELECT model_id, []::BIGINT[], 0::DOUBLE, [c.rhs FOR c IN cons] FROM lp_models
    UNION ALL
    SELECT model_id, list_append(chosen, x), earned + profit * x,
        [room[i] - coefs[i] * x FOR i IN range(1, len(room) + 1)]
    FROM plans JOIN choices USING (model_id)
    WHERE place = len(chosen) + 1
)
SELECT model_id, array_to_string(chosen, ',') AS plan_values,
    if(abs(earned) < 0.0001, 0, earned) AS objective
FROM plans JOIN lp_models USING (model_id)
WHERE len(chosen) = len(vars) AND list_min(room) > -0.0001
QUALIFY max(earned) OVER (PARTITION BY model_id) - earned < 0.0001
