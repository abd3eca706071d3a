SELECT plan_row_id, placement_name, campaign, vendor, start_date, end_date,
       coalesce(planned_net_cost, 0) + 0.0 AS planned_net_cost,
       coalesce(planned_impressions, 0) + 0.0 AS planned_impressions
FROM plan_placements
