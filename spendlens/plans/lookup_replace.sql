WITH pairs AS (
  SELECT regexp_replace(trim(placement_name), '\.0$', '') AS id,
         trim(regexp_replace(campaign, '\s+', ' ', 'g')) AS name, max(edited_at) AS o
  FROM placement_dictionary WHERE placement_name IS NOT NULL AND campaign IS NOT NULL GROUP BY 1, 2),
names AS (
  SELECT id, name FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY o DESC, name DESC) AS rn FROM pairs)
  WHERE rn = 1)
SELECT a.source_key, a.pull_id, a.day, coalesce(n.name, a.placement) AS placement, a.impressions
FROM ad_delivery a LEFT JOIN names n ON n.id = regexp_replace(trim(a.placement), '\.0$', '')
