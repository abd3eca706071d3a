WITH p AS (SELECT plan_key, min(start_date) AS s, max(end_date) AS e FROM budget_lines GROUP BY plan_key),
d AS (SELECT plan_key, min(day) AS ds, max(day) AS de FROM costed WHERE net_cost > 0 AND plan_key IS NOT NULL GROUP BY plan_key)
SELECT p.plan_key,
       CASE WHEN s IS NULL OR e IS NULL OR s = e THEN ds ELSE s END AS start_date,
       CASE WHEN s IS NULL OR e IS NULL OR s = e THEN de ELSE e END AS end_date
FROM p LEFT JOIN d ON d.plan_key = p.plan_key
