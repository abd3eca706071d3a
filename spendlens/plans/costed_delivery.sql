SELECT source_key, day, placement, plan_key, buy_model, net_cost, net_cost_final,
       agency_fee, programmatic_fee, total_cost
FROM costed
