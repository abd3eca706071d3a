SELECT source_key, pull_id, day, placement, net_cost_final, agency_fee FROM costed
