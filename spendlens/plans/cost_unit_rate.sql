SELECT source_key, pull_id, day, placement, buy_model, coalesce(unit_cost, reported_net_cost) AS net_cost
FROM unit_priced
