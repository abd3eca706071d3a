WITH readings AS (
  SELECT store_id, CAST(date_trunc('month', observed_at) AS DATE) AS month, reviews_positive AS good, reviews_total - reviews_positive AS bad
  FROM title_observations WHERE store_id IS NOT NULL AND reviews_positive IS NOT NULL AND reviews_total IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY store_id, date_trunc('month', observed_at) ORDER BY observed_at DESC, obs_id DESC) = 1
), changes AS (
  SELECT store_id, month, lag(month) OVER w AS prior_month, good - lag(good) OVER w AS positive, bad - lag(bad) OVER w AS negative
  FROM readings WINDOW w AS (PARTITION BY store_id ORDER BY month)
)
SELECT * FROM changes WHERE prior_month IS NOT NULL
