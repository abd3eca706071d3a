WITH schedules AS (
  SELECT *, [rate_1, rate_2, rate_3, rate_4, rate_5] AS rates, [date_1, date_2, date_3, date_4] AS dates,
         CAST(right(buy_model, 1) AS INTEGER) AS tiers
  FROM (SELECT * FROM rate_schedules
        QUALIFY row_number() OVER (PARTITION BY placement_name ORDER BY edited_at DESC, schedule_id DESC) = 1)
  WHERE buy_model IN ('CPA2', 'CPA3', 'CPA4', 'CPA5', 'CPLP2', 'CPLP3')
), rated AS (
  SELECT d.*, s.buy_model,
    CASE WHEN d.day IS NULL THEN NULL
         WHEN d.day >= dates[tiers - 1] THEN coalesce(rates[tiers], 0)
         WHEN d.day < dates[1] THEN coalesce(rates[1], 0)
         ELSE coalesce(rates[1 + coalesce(list_max([k FOR k IN range(1, tiers) IF d.day >= dates[k]]), 0)], 0) END AS rate
  FROM ad_delivery d JOIN schedules s ON s.placement_name = d.placement
)
SELECT source_key, pull_id, day, placement, buy_model, rate,
       rate * coalesce(CASE WHEN buy_model LIKE 'CPA%' THEN conversions ELSE landing_pages END, 0) AS net_cost
FROM rated
