WITH latest AS (SELECT source_key, max(pull_id) AS latest FROM ad_delivery GROUP BY source_key),
pull_daily AS (
  SELECT a.source_key, a.pull_id, a.day, a.placement, l.latest,
         sum(coalesce(impressions, 0)) AS impressions, sum(coalesce(clicks, 0)) AS clicks,
         sum(coalesce(net_cost, 0)) AS net_cost
  FROM ad_delivery a JOIN latest l ON l.source_key = a.source_key
  GROUP BY a.source_key, a.pull_id, a.day, a.placement, l.latest),
earlier AS (
  SELECT source_key, day, placement, sum(impressions) AS impressions, sum(clicks) AS clicks, sum(net_cost) AS net_cost
  FROM pull_daily WHERE pull_id < latest GROUP BY source_key, day, placement),
newest AS (SELECT source_key, day, placement, impressions, clicks, net_cost FROM pull_daily WHERE pull_id = latest)
SELECT * FROM earlier e WHERE NOT EXISTS (
  SELECT 1 FROM newest n WHERE n.source_key IS NOT DISTINCT FROM e.source_key AND n.day IS NOT DISTINCT FROM e.day
                           AND n.placement IS NOT DISTINCT FROM e.placement)
UNION ALL
SELECT * FROM newest
