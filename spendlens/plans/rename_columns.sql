SELECT dictionary AS source_key, placement_name AS placement, campaign AS label, vendor AS "label 1", buy_rate
FROM placement_dictionary
