SELECT a.source_key, a.pull_id, a.day, a.placement, s.source_type, s.vendor, s.k IS NOT NULL AS matched
FROM ad_delivery a
LEFT JOIN (SELECT regexp_replace(trim(source_key), '\.0$', '') AS k, source_type, vendor FROM source_specs) s
  ON s.k = regexp_replace(trim(a.source_key), '\.0$', '')
