WITH schedules AS (
  SELECT * FROM rate_schedules
  QUALIFY row_number() OVER (PARTITION BY placement_name ORDER BY edited_at DESC, schedule_id DESC) = 1
)
SELECT row_id, source_key, day, placement, buy_model,
  CASE buy_model
    WHEN 'CPA/CPM' THEN CASE WHEN day IS NULL THEN NULL
                             WHEN day >= date_1 THEN coalesce(rate_2, 0) * coalesce(impressions, 0) / 1000
                             ELSE coalesce(rate_1, 0) * coalesce(conversions, 0) END
    WHEN 'CPNU/CPSU' THEN coalesce(rate_1, 0) * coalesce(new_users, 0) + coalesce(rate_2, 0) * coalesce(sign_ups, 0)
    ELSE coalesce(net_cost, 0) / 0.85 END AS net_cost
FROM acquisition_delivery JOIN schedules ON placement_name = placement
WHERE buy_model IN ('CPA/CPM', 'CPNU/CPSU', 'Gross-Up')
