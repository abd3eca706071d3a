SELECT campaign, vendor, sum(impressions) AS impressions, sum(clicks) AS clicks,
       sum(video_views) AS video_views, sum(views_100) AS views_100, sum(conversions) AS conversions,
       sum(revenue) AS revenue, sum(net_cost_final) AS net_cost_final,
       min(day) AS first_day, max(day) AS last_day
FROM costed GROUP BY campaign, vendor
