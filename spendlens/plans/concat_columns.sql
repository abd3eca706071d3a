SELECT plan_row_id, coalesce(campaign, '') || '_' || coalesce(vendor, '') AS campaign, placement_name
FROM plan_placements
