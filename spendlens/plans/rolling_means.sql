WITH d AS (SELECT campaign, day, sum(net_cost_final) AS cost FROM costed WHERE day IS NOT NULL GROUP BY campaign, day),
s AS (SELECT day, row_number() OVER (ORDER BY day) AS step FROM (SELECT DISTINCT day FROM costed WHERE day IS NOT NULL)),
j AS (SELECT d.*, s.step FROM d JOIN s USING (day))
SELECT campaign, day, cost,
       avg(cost) OVER (PARTITION BY campaign ORDER BY step RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS mean_3,
       avg(cost) OVER (PARTITION BY campaign ORDER BY step RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS mean_7,
       avg(cost) OVER (PARTITION BY campaign ORDER BY step RANGE BETWEEN 29 PRECEDING AND CURRENT ROW) AS mean_30
FROM j
