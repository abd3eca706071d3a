SELECT source_key, placement, count(*) AS rows FROM ad_delivery a
WHERE placement IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM placement_dictionary d WHERE d.dictionary = a.source_key AND d.placement_name = a.placement)
GROUP BY source_key, placement
