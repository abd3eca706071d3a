SELECT source_key, pull_id, day, placement, campaign, vendor, country, buy_model, buy_rate, package, placement_date
FROM enriched
