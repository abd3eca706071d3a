SELECT source_key, pull_id, day, placement, variable, value FROM (
  SELECT source_key, pull_id, day, placement, coalesce(views_25, 0) AS views_25, coalesce(views_50, 0) AS views_50,
         coalesce(views_75, 0) AS views_75, coalesce(views_100, 0) AS views_100 FROM ad_delivery)
UNPIVOT INCLUDE NULLS (value FOR variable IN (views_25, views_50, views_75, views_100))
