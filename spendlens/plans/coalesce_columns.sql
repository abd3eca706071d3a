SELECT obs_id, title_name, coalesce(store_id, stream_id) AS store_id FROM title_observations
