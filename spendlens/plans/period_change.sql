WITH w AS (SELECT campaign, CAST(date_trunc('week', day) AS DATE) AS week, sum(net_cost_final) AS cost
           FROM costed WHERE day IS NOT NULL GROUP BY campaign, week),
l AS (SELECT *, lag(cost) OVER (PARTITION BY campaign ORDER BY week) AS prev FROM w)
SELECT campaign, week, cost, CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE (cost - prev) / prev END AS change
FROM l
