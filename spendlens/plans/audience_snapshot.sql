WITH o AS (SELECT * FROM title_observations WHERE store_id IS NOT NULL),
ow AS (SELECT store_id, arg_max(owners, (observed_at, obs_id)) AS owners FROM o WHERE owners IS NOT NULL GROUP BY store_id),
wi AS (SELECT store_id, arg_max(wishlists, (observed_at, obs_id)) AS wishlists FROM o WHERE wishlists IS NOT NULL GROUP BY store_id),
rv AS (SELECT store_id, arg_max(CASE WHEN reviews_total <> 0 THEN reviews_positive / reviews_total END, (observed_at, obs_id)) AS review_rate
       FROM o WHERE reviews_positive IS NOT NULL AND reviews_total IS NOT NULL GROUP BY store_id),
k AS (SELECT store_id, max(players) AS players FROM o GROUP BY store_id)
SELECT k.store_id, coalesce(ow.owners, 0) AS owners, coalesce(wi.wishlists, 0) AS wishlists,
       coalesce(k.players, 0) AS players, rv.review_rate
FROM k LEFT JOIN ow USING (store_id) LEFT JOIN wi USING (store_id) LEFT JOIN rv USING (store_id)
