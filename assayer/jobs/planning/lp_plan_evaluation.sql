WITH plans AS (
    SELECT * FROM lp_proposals JOIN lp_models USING (model_id)
    WHERE kind = 'plan' AND len(entries) = len([e FOR e IN entries
        IF NOT isnan(e.amount) AND list_contains([v.var_name FOR v IN vars], e.ref_name)])
), amounts AS (
    SELECT proposal_id, v.var_name, v.profit,
        coalesce(list_sum([e.amount FOR e IN entries IF e.ref_name = v.var_name]), 0) AS amount
    FROM (SELECT *, unnest(vars) AS v FROM plans)
), constraints AS (
    SELECT proposal_id, model_id, c.* FROM (SELECT *, unnest(cons) AS c FROM plans)
), uses AS (
    SELECT proposal_id, con_name, sum(coef * amount) AS total
    FROM (SELECT proposal_id, con_name, unnest(terms, recursive := TRUE) FROM constraints)
    JOIN amounts USING (proposal_id, var_name)
    GROUP BY ALL
)
SELECT proposal_id, con_name, model_id, if(abs(total) >= 0.0001, total, 0) AS used,
    if(abs(rhs - coalesce(total, 0)) < 0.0001, 0, rhs - coalesce(total, 0)) AS slack,
    slack = 0 AS is_binding, if(abs(earned) < 0.0001, 0, earned) AS objective,
    lowest > -0.0001 AND min(slack) OVER (PARTITION BY proposal_id) >= 0 AS is_feasible
FROM constraints
LEFT JOIN uses USING (proposal_id, con_name)
JOIN (SELECT proposal_id, sum(profit * amount) AS earned, min(amount) AS lowest FROM amounts
    GROUP BY ALL)
    USING (proposal_id)
