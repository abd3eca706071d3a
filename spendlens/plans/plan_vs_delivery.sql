WITH planned AS (
  SELECT trim(regexp_replace(campaign, '\s+', ' ', 'g')) AS campaign, trim(regexp_replace(vendor, '\s+', ' ', 'g')) AS vendor,
         CAST(date_trunc('month', d) AS DATE) AS month, 0 AS i, 0 AS c,
         planned_impressions / (date_diff('day', start_date, end_date) + 1) AS pi,
         planned_net_cost / (date_diff('day', start_date, end_date) + 1) AS pc
  FROM plan_placements, LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d)
  WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
), together AS (
  SELECT campaign, vendor, month, i, c, pi, pc FROM planned
  UNION ALL SELECT campaign, vendor, CAST(date_trunc('month', day) AS DATE), impressions, net_cost_final, 0, 0 FROM costed
)
SELECT campaign, vendor, month, coalesce(sum(pi), 0) AS planned_impressions, coalesce(sum(i), 0) AS impressions,
       coalesce(sum(pc), 0) AS planned_net_cost, coalesce(sum(c), 0) AS net_cost_final, sum(c) / nullif(sum(pc), 0) AS spent_share
FROM together GROUP BY campaign, vendor, month
