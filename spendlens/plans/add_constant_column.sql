SELECT plan_key, campaign, vendor, planned_net_cost, 'USD' AS currency FROM budget_lines
