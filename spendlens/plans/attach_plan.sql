WITH f AS (SELECT plan_key, min(day) AS first_day FROM enriched WHERE plan_key IS NOT NULL AND day IS NOT NULL GROUP BY plan_key)
SELECT b.plan_key, b.planned_net_cost, b.uncapped, f.first_day FROM budget_lines b LEFT JOIN f ON f.plan_key = b.plan_key
