WITH c AS (
  SELECT translate(regexp_replace(placement, '["\r\n\t]', '', 'g'), '\', '/') AS placement,
         translate(regexp_replace(campaign, '["\r\n\t]', '', 'g'), '\', '/') AS campaign,
         translate(regexp_replace(vendor, '["\r\n\t]', '', 'g'), '\', '/') AS vendor,
         day, source_key, country, impressions, clicks, net_cost_final, total_cost
  FROM costed),
e AS (
  SELECT day, placement, source_key, campaign, vendor, country FROM c
  GROUP BY day, placement, source_key, campaign, vendor, country
  HAVING sum(impressions) <> 0 OR sum(clicks) <> 0 OR sum(net_cost_final) <> 0 OR sum(total_cost) <> 0)
SELECT DISTINCT 'campaign' AS level, campaign AS name, campaign, CAST(NULL AS VARCHAR) AS vendor FROM e WHERE campaign IS NOT NULL
UNION ALL
SELECT DISTINCT 'vendor', vendor, CAST(NULL AS VARCHAR), vendor FROM e
UNION ALL
SELECT 'placement', placement, campaign, vendor FROM (
  SELECT placement, campaign, vendor,
         row_number() OVER (PARTITION BY placement ORDER BY campaign NULLS LAST, vendor NULLS LAST) AS rn
  FROM (SELECT DISTINCT placement, campaign, vendor FROM e)) WHERE rn = 1
