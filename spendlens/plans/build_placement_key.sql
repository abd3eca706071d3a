SELECT dictionary, placement_name, edited_at,
       concat_ws('_', coalesce(campaign, ''), coalesce(vendor, ''), coalesce(country, ''),
                 coalesce(environment, ''), coalesce(buy_model, ''), coalesce(replace(targeting, '_', ''), ''),
                 coalesce(creative, ''), coalesce(package, '')) AS full_placement
FROM placement_dictionary
