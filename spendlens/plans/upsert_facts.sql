SELECT store_id, day, players, reviews_positive, reviews_total FROM (
  SELECT *, CAST(observed_at AS DATE) AS day,
         row_number() OVER (PARTITION BY store_id, CAST(observed_at AS DATE) ORDER BY observed_at DESC, obs_id DESC) AS rn
  FROM title_observations WHERE store_id IS NOT NULL) WHERE rn = 1
