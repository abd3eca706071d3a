SELECT source_key, pull_id, day, placement, impressions, clicks FROM ad_delivery
WHERE day IS NOT NULL AND placement IS NOT NULL AND coalesce(impressions, 0) <> 0
  AND source_key IN (SELECT source_key FROM source_specs WHERE source_type = 'platform')
