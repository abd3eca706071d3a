SELECT source_key, day, placement, count(*) AS rows, sum(coalesce(impressions, 0)) AS impressions,
       sum(coalesce(clicks, 0)) AS clicks, sum(coalesce(net_cost, 0)) AS net_cost
FROM ad_delivery GROUP BY source_key, day, placement
