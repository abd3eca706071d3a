WITH s AS (SELECT plan_key, sum(net_cost) AS spend FROM costed WHERE plan_key IS NOT NULL GROUP BY plan_key),
b AS (SELECT plan_key, sum(coalesce(planned_net_cost, 0)) AS budget FROM budget_lines GROUP BY plan_key),
j AS (SELECT coalesce(s.plan_key, b.plan_key) AS plan_key, coalesce(spend, 0) AS spend, coalesce(budget, 0) AS budget
      FROM s FULL OUTER JOIN b ON s.plan_key = b.plan_key),
d AS (SELECT plan_key, day, sum(net_cost) AS cost FROM costed WHERE plan_key IS NOT NULL AND day IS NOT NULL GROUP BY plan_key, day),
r AS (SELECT plan_key, avg(cost) AS rate FROM (
        SELECT *, row_number() OVER (PARTITION BY plan_key ORDER BY day DESC) AS rn FROM d) WHERE rn <= 3 GROUP BY plan_key),
x AS (SELECT j.*, r.rate,
             CASE WHEN r.rate > 0 THEN DATE '2024-06-29' + CAST(ceil((j.budget - j.spend) / r.rate) AS INTEGER) END AS proj
      FROM j LEFT JOIN r ON r.plan_key = j.plan_key),
y AS (SELECT *, CASE WHEN budget <= 0 THEN 'No Planned'
                     WHEN spend / budget > 1.5 THEN 'Over Delivered'
                     WHEN spend >= budget THEN 'Delivered'
                     WHEN proj IS NULL OR proj > DATE '2025-06-30' THEN 'Greater than 1 Year'
                     ELSE 'Projected' END AS status FROM x)
SELECT plan_key, status, CASE WHEN status = 'Projected' THEN proj END AS completion,
       CASE WHEN budget = 0 THEN 0 ELSE 100 * spend / budget END AS pct_delivered
FROM y
