SELECT obs_id, title_name, release.coming_soon AS "release - coming_soon", release.date AS "release - date", price_cents
FROM title_observations
