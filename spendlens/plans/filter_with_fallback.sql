SELECT source_key, pull_id, day, placement, impressions FROM (
  SELECT *, bool_or(hit) OVER (PARTITION BY source_key) AS any_hit FROM (
    SELECT *, coalesce(contains(placement, '_CTV_'), false) OR coalesce(contains(placement, '_CPCV_'), false)
              OR coalesce(contains(placement, '_CPV_'), false) AS hit
    FROM ad_delivery))
WHERE hit OR NOT any_hit
