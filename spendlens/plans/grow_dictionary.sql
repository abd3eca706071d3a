WITH existing AS (
  SELECT placement_name, dictionary, campaign, vendor, country, environment, buy_model, buy_rate,
         targeting, creative, package FROM (SELECT DISTINCT * FROM placement_dictionary)),
new_keys AS (
  SELECT DISTINCT source_key AS dictionary, placement AS placement_name FROM ad_delivery a
  WHERE placement IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM placement_dictionary d WHERE d.dictionary = a.source_key AND d.placement_name = a.placement)),
decoded AS (
  SELECT placement_name, dictionary, t[1] AS campaign, t[2] AS vendor, t[3] AS country, t[4] AS environment,
         t[5] AS buy_model,
         CASE WHEN regexp_matches(t[6], '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') THEN TRY_CAST(trim(t[6]) AS DOUBLE) END AS buy_rate,
         t[7] AS targeting, t[8] AS creative, t[9] AS package
  FROM (SELECT *, string_split(placement_name, '_') AS t FROM new_keys))
SELECT * FROM existing UNION ALL SELECT * FROM decoded
