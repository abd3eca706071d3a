WITH s AS (SELECT plan_key, sum(net_cost) AS spend FROM costed WHERE plan_key IS NOT NULL GROUP BY plan_key),
b AS (SELECT plan_key, sum(coalesce(planned_net_cost, 0)) AS budget FROM budget_lines GROUP BY plan_key),
j AS (SELECT coalesce(s.plan_key, b.plan_key) AS plan_key, coalesce(spend, 0) AS spend, coalesce(budget, 0) AS budget
      FROM s FULL OUTER JOIN b ON s.plan_key = b.plan_key),
r AS (SELECT *, CASE WHEN budget = 0 THEN 0 ELSE spend / budget END AS ratio FROM j)
SELECT plan_key, spend, budget, ratio,
       CASE WHEN ratio > 1.5 THEN 'over' WHEN ratio > 1 THEN 'full' ELSE 'under' END AS status
FROM r
