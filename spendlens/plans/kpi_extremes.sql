WITH g AS (
  SELECT campaign, kpi, vendor, sum(clicks) c, sum(impressions) i, sum(views_100) v100,
         sum(video_views) vv, sum(revenue) rev, sum(net_cost_final) nc, sum(conversions) conv
  FROM costed WHERE kpi IN ('CTR', 'CPM', 'CPC', 'VCR', 'CPA', 'ROAS') GROUP BY campaign, kpi, vendor),
v AS (
  SELECT campaign, kpi, vendor,
         CASE kpi WHEN 'CTR' THEN CASE WHEN i = 0 THEN NULL ELSE c / i END
                  WHEN 'CPM' THEN CASE WHEN i = 0 THEN NULL ELSE 1000 * nc / i END
                  WHEN 'CPC' THEN CASE WHEN c = 0 THEN NULL ELSE nc / c END
                  WHEN 'VCR' THEN CASE WHEN vv = 0 THEN NULL ELSE v100 / vv END
                  WHEN 'CPA' THEN CASE WHEN conv = 0 THEN NULL ELSE nc / conv END
                  WHEN 'ROAS' THEN CASE WHEN nc = 0 THEN NULL ELSE rev / nc END END AS value
  FROM g),
r AS (
  SELECT *, row_number() OVER (PARTITION BY campaign, kpi ORDER BY value ASC, vendor ASC) AS lo,
            row_number() OVER (PARTITION BY campaign, kpi ORDER BY value DESC, vendor ASC) AS hi
  FROM v WHERE value > 0)
SELECT campaign, kpi, 'low' AS side, vendor, value FROM r WHERE lo <= 3
UNION ALL
SELECT campaign, kpi, 'high' AS side, vendor, value FROM r WHERE hi <= 3
