WITH schedules AS (
  SELECT *, [rate_1, rate_2, rate_3, rate_4, rate_5] AS rates, [date_1, date_2, date_3, date_4] AS dates,
         try_cast(right(buy_model, 1) AS INTEGER) AS tiers
  FROM (SELECT * FROM rate_schedules
        QUALIFY row_number() OVER (PARTITION BY placement_name ORDER BY edited_at DESC, schedule_id DESC) = 1)
), acquired AS (
  SELECT d.*,
    CASE WHEN buy_model IN ('CPA2', 'CPA3', 'CPA4', 'CPA5', 'CPLP2', 'CPLP3') THEN
           coalesce(CASE WHEN buy_model LIKE 'CPA%' THEN conversions ELSE landing_pages END, 0) *
           CASE WHEN day IS NULL THEN NULL
                WHEN day >= dates[tiers - 1] THEN coalesce(rates[tiers], 0)
                WHEN day < dates[1] THEN coalesce(rates[1], 0)
                ELSE coalesce(rates[1 + coalesce(list_max([k FOR k IN range(1, tiers) IF day >= dates[k]]), 0)], 0) END
         WHEN buy_model = 'CPA/CPM' THEN
           CASE WHEN day IS NULL THEN NULL
                WHEN day >= date_1 THEN coalesce(rate_2, 0) * coalesce(impressions, 0) / 1000
                ELSE coalesce(rate_1, 0) * coalesce(conversions, 0) END
         WHEN buy_model = 'CPNU/CPSU' THEN coalesce(rate_1, 0) * coalesce(new_users, 0) + coalesce(rate_2, 0) * coalesce(sign_ups, 0)
         WHEN buy_model = 'Gross-Up' THEN net_cost / 0.85
         ELSE net_cost END AS cost
  FROM acquisition_delivery d LEFT JOIN schedules s ON s.placement_name = d.placement
), report AS (
  SELECT split_part(placement, '_', 1) AS campaign, CAST(date_trunc('month', day) AS DATE) AS month,
         coalesce(sum(cost), 0) AS net_cost, coalesce(sum(conversions), 0) AS conversions,
         coalesce(sum(new_users), 0) AS new_users, coalesce(sum(sign_ups), 0) AS sign_ups
  FROM acquired GROUP BY ALL
)
SELECT *, net_cost / nullif(conversions, 0) AS cost_per_conversion, net_cost / nullif(new_users, 0) AS cost_per_new_user,
       net_cost / nullif(sign_ups, 0) AS cost_per_sign_up
FROM report
