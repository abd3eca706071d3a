SELECT a.source_key, a.pull_id, a.day, a.placement, a.impressions, a.net_cost
FROM ad_delivery a LEFT JOIN source_specs s ON s.source_key = a.source_key
WHERE s.source_key IS NULL
   OR coalesce((s.start_date IS NULL OR a.day >= s.start_date) AND (s.end_date IS NULL OR a.day <= s.end_date), false)
