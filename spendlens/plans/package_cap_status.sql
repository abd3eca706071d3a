WITH c AS (SELECT package, sum(cap) AS cap FROM package_caps WHERE cap_metric = 'Net Cost' GROUP BY package),
s AS (SELECT package, sum(coalesce(unit_cost, reported_net_cost)) AS spend FROM unit_priced WHERE package IS NOT NULL GROUP BY package),
j AS (SELECT c.package, c.cap, coalesce(s.spend, 0) AS spend,
             CASE WHEN c.cap = 0 THEN NULL ELSE coalesce(s.spend, 0) / c.cap END AS ratio
      FROM c LEFT JOIN s ON s.package = c.package)
SELECT package, cap, spend, ratio,
       CASE WHEN ratio > 1.5 THEN 'over' WHEN ratio >= 1 THEN 'full' ELSE 'under' END AS status FROM j
