SELECT a.source_key, a.day, a.placement,
       coalesce(a.impressions, 0) * coalesce(s.metric_factor, 1) AS impressions,
       coalesce(a.clicks, 0) * coalesce(s.metric_factor, 1) AS clicks,
       coalesce(a.net_cost, 0) * coalesce(s.metric_factor, 1) AS net_cost
FROM ad_delivery a LEFT JOIN source_specs s ON s.source_key = a.source_key
