WITH spans AS (
  SELECT source_key, max_pull_days, CAST(unnest(range(start_date, least(coalesce(end_date, DATE '2024-06-30'), DATE '2024-06-30') + 1, INTERVAL 1 DAY)) AS DATE) AS day
  FROM source_specs WHERE source_type = 'platform'
), wanted AS (
  SELECT s.*, NOT EXISTS (SELECT 1 FROM ad_delivery a WHERE a.source_key = s.source_key AND a.day = s.day) AS missing FROM spans s
), runs AS (
  SELECT *, day - CAST(row_number() OVER (PARTITION BY source_key ORDER BY day) AS INTEGER) AS run
  FROM wanted WHERE missing OR day >= DATE '2024-06-16'
), requests AS (
  SELECT *, CASE WHEN max_pull_days IS NULL THEN 0
              ELSE (row_number() OVER (PARTITION BY source_key, run ORDER BY day) - 1) // greatest(max_pull_days - 3, 1) END AS request FROM runs
)
SELECT source_key, min(day) AS start_day, max(day) AS end_day, count(*) AS days, count(*) FILTER (missing) AS missing_days
FROM requests GROUP BY source_key, run, request
