SELECT dictionary, placement_name, campaign, vendor, country, environment, buy_model, buy_rate,
       placement_date, package, serving, CAST(NULL AS VARCHAR) AS ad_type, edited_at
FROM placement_dictionary
