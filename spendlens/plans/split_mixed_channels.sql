WITH labelled AS (
  SELECT source_key, pull_id, day, placement,
         CASE WHEN regexp_matches(n, '(^|[^a-z0-9])(search|sem)([^a-z0-9]|$)') THEN 'search'
              WHEN regexp_matches(n, '(^|[^a-z0-9])(ctv|stream|video)([^a-z0-9]|$)') THEN 'video' END AS channel
  FROM (SELECT *, coalesce(lower(concat_ws(' ', string_split(placement, '_')[1], string_split(placement, '_')[2])), '') AS n
        FROM ad_delivery WHERE starts_with(source_key, 'API_')))
SELECT l.source_key, pull_id, day, placement, channel, coalesce(m.mixed, false) AS mixed
FROM labelled l JOIN (
  SELECT source_key, bool_or(channel = 'search') AND bool_or(channel = 'video') AS mixed
  FROM labelled GROUP BY source_key) m ON m.source_key = l.source_key
