WITH g AS (SELECT campaign, vendor, sum(net_cost_final) AS cost FROM costed GROUP BY campaign, vendor),
t AS (SELECT *, sum(cost) OVER (PARTITION BY campaign) AS total FROM g)
SELECT campaign, vendor, cost, CASE WHEN total = 0 THEN NULL ELSE 100 * cost / total END AS pct FROM t
