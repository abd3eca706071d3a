WITH e AS (
  SELECT vendor, vendor_type, coalesce(unit_cost, reported_net_cost) AS net,
         CASE WHEN starts_with(source_key, 'AdServer_') AND serving IS NOT NULL AND serving <> ''
              THEN coalesce(ad_rate, 0) * impressions / 1000 ELSE 0 END AS serving
  FROM unit_priced WHERE vendor IS NOT NULL),
g AS (SELECT vendor, sum(serving) AS serving, sum(net) AS net, bool_or(coalesce(vendor_type = 'Programmatic', false)) AS prog
      FROM e GROUP BY vendor)
SELECT vendor, serving, net, serving / net AS share FROM g
WHERE net > 0 AND serving / net > CASE WHEN prog THEN 0.09 ELSE 0.06 END
