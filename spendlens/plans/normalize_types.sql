SELECT source_key, pull_id, day, trim(regexp_replace(placement, '\s+', ' ', 'g')) AS placement,
       trim(regexp_replace(ad_name, '\s+', ' ', 'g')) AS ad_name,
       coalesce(impressions, 0) AS impressions, coalesce(clicks, 0) AS clicks, coalesce(net_cost, 0) AS net_cost,
       coalesce(video_views, 0) AS video_views, coalesce(views_100, 0) AS views_100,
       coalesce(conversions, 0) AS conversions, coalesce(revenue, 0) AS revenue
FROM ad_delivery
