SELECT source_key, pull_id, day, placement,
       CASE WHEN starts_with(source_key, 'AdServer_') AND serving IS NOT NULL AND serving <> ''
            THEN coalesce(ad_rate, 0) * impressions / 1000 ELSE 0 END AS serving_cost
FROM enriched
