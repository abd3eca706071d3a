WITH n AS (SELECT DISTINCT placement, string_split(placement, '_') AS t FROM ad_delivery WHERE placement IS NOT NULL)
SELECT placement, t[1] AS campaign, t[2] AS vendor, t[3] AS country, t[4] AS environment, t[5] AS buy_model,
       t[6] AS buy_rate_text, t[7] AS targeting, t[8] AS creative, t[9] AS package
FROM n
