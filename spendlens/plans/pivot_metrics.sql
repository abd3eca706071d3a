WITH typed AS (
  SELECT a.day, coalesce(s.source_type, 'unknown') AS st,
         coalesce(a.impressions, 0) AS imps, coalesce(a.clicks, 0) AS clk
  FROM ad_delivery a LEFT JOIN source_specs s ON s.source_key = a.source_key)
SELECT day,
       coalesce(sum(CASE WHEN st = 'platform' THEN imps END), 0) AS impressions_platform,
       coalesce(sum(CASE WHEN st = 'platform' THEN clk END), 0) AS clicks_platform,
       coalesce(sum(CASE WHEN st = 'adserver' THEN imps END), 0) AS impressions_adserver,
       coalesce(sum(CASE WHEN st = 'adserver' THEN clk END), 0) AS clicks_adserver,
       coalesce(sum(CASE WHEN st = 'manual' THEN imps END), 0) AS impressions_manual,
       coalesce(sum(CASE WHEN st = 'manual' THEN clk END), 0) AS clicks_manual,
       coalesce(sum(CASE WHEN st = 'mediaplan' THEN imps END), 0) AS impressions_mediaplan,
       coalesce(sum(CASE WHEN st = 'mediaplan' THEN clk END), 0) AS clicks_mediaplan,
       coalesce(sum(CASE WHEN st = 'unknown' THEN imps END), 0) AS impressions_unknown,
       coalesce(sum(CASE WHEN st = 'unknown' THEN clk END), 0) AS clicks_unknown
FROM typed GROUP BY day
