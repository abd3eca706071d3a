SELECT plan_row_id, CAST(d AS DATE) AS day,
       planned_net_cost / (date_diff('day', start_date, end_date) + 1) AS planned_net_cost,
       planned_impressions / (date_diff('day', start_date, end_date) + 1) AS planned_impressions
FROM plan_placements, LATERAL (SELECT unnest(generate_series(start_date, end_date, INTERVAL 1 DAY)) AS d)
WHERE start_date IS NOT NULL AND end_date IS NOT NULL AND end_date >= start_date
