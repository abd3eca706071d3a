SELECT source_key, pull_id, day, placement, impressions, clicks, net_cost, video_views, views_100,
       clicks / nullif(impressions, 0) AS ctr, 1000 * net_cost / nullif(impressions, 0) AS cpm,
       net_cost / nullif(clicks, 0) AS cpc, views_100 / nullif(video_views, 0) AS vcr
FROM ad_delivery
