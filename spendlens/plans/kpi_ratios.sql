WITH g AS (
  SELECT campaign, sum(clicks) c, sum(impressions) i, sum(views_100) v100, sum(video_views) vv,
         sum(revenue) rev, sum(net_cost_final) nc, sum(conversions) conv, sum(landing_pages) lp
  FROM costed GROUP BY campaign)
SELECT campaign,
       CASE WHEN i = 0 THEN NULL ELSE c / i END AS ctr,
       CASE WHEN vv = 0 THEN NULL ELSE v100 / vv END AS vcr,
       CASE WHEN nc = 0 THEN NULL ELSE rev / nc END AS roas,
       CASE WHEN c = 0 THEN NULL ELSE nc / c END AS cpc,
       CASE WHEN conv = 0 THEN NULL ELSE nc / conv END AS cpa,
       CASE WHEN lp = 0 THEN NULL ELSE nc / lp END AS cplp,
       CASE WHEN v100 = 0 THEN NULL ELSE nc / v100 END AS cpcv,
       CASE WHEN vv = 0 THEN NULL ELSE nc / vv END AS cpv,
       CASE WHEN i = 0 THEN NULL ELSE 1000 * nc / i END AS cpm
FROM g
