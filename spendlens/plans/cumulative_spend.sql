SELECT plan_key, day, day_cost,
       sum(day_cost) OVER (PARTITION BY plan_key ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_cost
FROM (SELECT plan_key, day, sum(net_cost) AS day_cost FROM priced
      WHERE plan_key IS NOT NULL AND day IS NOT NULL GROUP BY plan_key, day)
