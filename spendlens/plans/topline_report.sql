WITH g AS (
  SELECT campaign, sum(impressions) impressions, sum(clicks) clicks, sum(net_cost_final) net_cost_final,
         sum(total_cost) total_cost, sum(video_views) video_views, sum(views_100) views_100,
         sum(conversions) conversions, sum(landing_pages) landing_pages, sum(revenue) revenue
  FROM costed GROUP BY campaign),
w AS (
  SELECT *, CASE WHEN impressions = 0 THEN NULL ELSE clicks / impressions END AS ctr,
            CASE WHEN impressions = 0 THEN NULL ELSE 1000 * net_cost_final / impressions END AS cpm,
            CASE WHEN clicks = 0 THEN NULL ELSE net_cost_final / clicks END AS cpc,
            CASE WHEN conversions = 0 THEN NULL ELSE net_cost_final / conversions END AS cpa,
            CASE WHEN video_views = 0 THEN NULL ELSE views_100 / video_views END AS vcr,
            CASE WHEN net_cost_final = 0 THEN NULL ELSE revenue / net_cost_final END AS roas
  FROM g)
SELECT campaign, metric, value
FROM w UNPIVOT INCLUDE NULLS (value FOR metric IN (impressions, clicks, net_cost_final, total_cost,
     video_views, views_100, conversions, landing_pages, revenue, ctr, cpm, cpc, cpa, vcr, roas))
