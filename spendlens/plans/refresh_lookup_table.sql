SELECT store_id, arg_max(name, row(observed_at, obs_id)) AS title_name
FROM (SELECT *, regexp_replace(title_name, '^[\s\x{85}\p{Z}]+|[\s\x{85}\p{Z}]+$', '', 'g') AS name FROM title_observations)
WHERE store_id IS NOT NULL AND name <> '' AND lower(name) <> 'nan'
GROUP BY store_id
