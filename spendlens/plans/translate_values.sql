WITH r AS (SELECT column_name, value, arg_max(new_value, rule_id) AS new_value FROM recode_rules
           WHERE function = 'Exact' AND value IS NOT NULL GROUP BY column_name, value)
SELECT d.placement_name, d.dictionary, d.edited_at,
       coalesce((SELECT new_value FROM r WHERE column_name = 'vendor' AND value = d.vendor), d.vendor) AS vendor,
       coalesce((SELECT new_value FROM r WHERE column_name = 'country' AND value = d.country), d.country) AS country,
       coalesce((SELECT new_value FROM r WHERE column_name = 'environment' AND value = d.environment), d.environment) AS environment,
       coalesce((SELECT new_value FROM r WHERE column_name = 'targeting' AND value = d.targeting), d.targeting) AS targeting
FROM placement_dictionary d
