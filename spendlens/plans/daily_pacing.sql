WITH p AS (SELECT plan_key, min(start_date) AS s, max(end_date) AS e,
                  sum(coalesce(planned_net_cost, 0)) AS budget FROM budget_lines GROUP BY plan_key),
d AS (SELECT plan_key, min(day) AS ds, max(day) AS de FROM costed WHERE net_cost > 0 AND plan_key IS NOT NULL GROUP BY plan_key),
f AS (SELECT p.plan_key, p.budget,
             CASE WHEN s IS NULL OR e IS NULL OR s = e THEN ds ELSE s END AS start_date,
             CASE WHEN s IS NULL OR e IS NULL OR s = e THEN de ELSE e END AS end_date
      FROM p LEFT JOIN d ON d.plan_key = p.plan_key),
c AS (SELECT plan_key, day, sum(net_cost_final) AS cost FROM costed
      WHERE plan_key IS NOT NULL AND day IS NOT NULL GROUP BY plan_key, day),
g AS (SELECT c.*, CASE WHEN c.day BETWEEN f.start_date AND f.end_date AND date_diff('day', f.start_date, f.end_date) <> 0
                       THEN coalesce(f.budget, 0) / date_diff('day', f.start_date, f.end_date) ELSE 0 END AS goal
      FROM c LEFT JOIN f ON f.plan_key = c.plan_key)
SELECT plan_key, day, cost, goal, CASE WHEN goal <> 0 THEN (cost / goal - 1) * 100 ELSE 0 END AS pacing FROM g
