SELECT source_key, pull_id, day, placement, plan_key, net_cost, net_cost_final FROM costed
