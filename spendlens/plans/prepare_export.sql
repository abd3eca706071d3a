WITH c AS (
  SELECT day,
         translate(regexp_replace(placement, '["\r\n\t]', '', 'g'), '\', '/') AS placement,
         translate(regexp_replace(source_key, '["\r\n\t]', '', 'g'), '\', '/') AS source_key,
         translate(regexp_replace(campaign, '["\r\n\t]', '', 'g'), '\', '/') AS campaign,
         translate(regexp_replace(vendor, '["\r\n\t]', '', 'g'), '\', '/') AS vendor,
         translate(regexp_replace(country, '["\r\n\t]', '', 'g'), '\', '/') AS country,
         impressions, clicks, net_cost_final, total_cost
  FROM costed)
SELECT day, placement, source_key, campaign, vendor, country, sum(impressions) AS impressions,
       sum(clicks) AS clicks, sum(net_cost_final) AS net_cost_final, sum(total_cost) AS total_cost
FROM c GROUP BY day, placement, source_key, campaign, vendor, country
HAVING sum(impressions) <> 0 OR sum(clicks) <> 0 OR sum(net_cost_final) <> 0 OR sum(total_cost) <> 0
