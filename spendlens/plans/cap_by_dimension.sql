WITH u AS (SELECT *, coalesce(unit_cost, reported_net_cost) AS cost FROM unit_priced),
caps AS (SELECT package, sum(cap) AS budget FROM package_caps WHERE cap_metric = 'Net Cost' GROUP BY package),
d AS (
  SELECT u.package, u.day, sum(u.cost) AS day_total, c.budget
  FROM u JOIN caps c ON c.package = u.package
  WHERE u.day IS NOT NULL AND c.budget > 0
  GROUP BY u.package, u.day, c.budget
),
r AS (
  SELECT *, min(CASE WHEN cum > budget THEN day END) OVER (PARTITION BY package) AS cross_day
  FROM (SELECT *, sum(day_total) OVER (PARTITION BY package ORDER BY day
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM d)
)
SELECT u.source_key, u.pull_id, u.day, u.placement, u.package, u.cost AS net_cost,
       CASE WHEN r.cross_day IS NULL OR u.day < r.cross_day THEN u.cost
            WHEN u.day = r.cross_day THEN u.cost - u.cost / r.day_total * (r.cum - r.budget)
            ELSE 0 END AS net_cost_capped
FROM u LEFT JOIN r ON r.package = u.package AND r.day = u.day
