SELECT source_key, pull_id, day, placement, impressions FROM ad_delivery
WHERE placement IS NOT NULL AND contains(placement, '_CTV_')
