WITH lags AS (
  SELECT source_key, CAST(loaded_at AS DATE) - day AS lag, count(*) AS n, sum(coalesce(impressions, 0)) AS seen
  FROM ad_delivery WHERE day IS NOT NULL GROUP BY ALL
), arrived AS (
  SELECT a.source_key, a.lag, sum(b.n) FILTER (b.lag <= a.lag) AS arrived_rows, sum(b.seen) FILTER (b.lag <= a.lag) AS arrived_impressions,
         sum(b.n) AS all_rows, sum(b.seen) AS all_seen
  FROM lags a JOIN lags b USING (source_key) GROUP BY a.source_key, a.lag
)
SELECT source_key, lag, arrived_rows, arrived_impressions, arrived_rows / all_rows AS row_share,
       arrived_impressions / nullif(all_seen, 0) AS impression_share
FROM arrived
