SELECT source_key, pull_id, placement, day,
       coalesce(impressions, 0) + 0.0 AS impressions, coalesce(clicks, 0) + 0.0 AS clicks,
       coalesce(net_cost, 0) + 0.0 AS net_cost, coalesce(video_views, 0) + 0.0 AS video_views,
       coalesce(views_100, 0) + 0.0 AS video_completions,
       coalesce(conversions, 0) + coalesce(purchases, 0) AS conversions
FROM ad_delivery
