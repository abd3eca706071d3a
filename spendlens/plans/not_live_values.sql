SELECT plan_row_id, vendor, country, package FROM plan_placements p
WHERE placement_date < DATE '2024-06-30'
  AND NOT EXISTS (SELECT 1 FROM ad_delivery a WHERE a.placement = p.placement_name
                  AND (a.impressions > 0 OR a.clicks > 0 OR a.net_cost > 0))
