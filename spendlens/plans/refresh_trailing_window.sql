WITH m AS (SELECT source_key, day, max(pull_id) AS pull_id FROM ad_delivery WHERE day >= DATE '2024-06-16' GROUP BY source_key, day)
SELECT a.source_key, a.pull_id, a.day, a.placement, a.impressions, a.clicks, a.net_cost FROM ad_delivery a
WHERE a.day IS NULL OR a.day < DATE '2024-06-16'
   OR EXISTS (SELECT 1 FROM m WHERE m.source_key = a.source_key AND m.day = a.day AND m.pull_id = a.pull_id)
