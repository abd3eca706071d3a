WITH d AS (
  SELECT plan_key, day, sum(impressions) AS impressions, sum(net_cost_final) AS net_cost_final
  FROM costed WHERE starts_with(campaign, 'EverRun') GROUP BY plan_key, day),
b AS (SELECT plan_key, sum(planned_net_cost) AS budget FROM budget_lines
      WHERE starts_with(campaign, 'EverRun') GROUP BY plan_key)
SELECT coalesce(d.plan_key, b.plan_key) AS plan_key, d.day, d.impressions, d.net_cost_final, b.budget
FROM d FULL JOIN b ON d.plan_key IS NOT DISTINCT FROM b.plan_key
