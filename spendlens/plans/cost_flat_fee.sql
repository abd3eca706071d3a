SELECT source_key, pull_id, day, placement, buy_model, net_cost
FROM priced WHERE buy_model IN ('FLAT', 'Flat', 'FlatImp', 'FLATCount')
