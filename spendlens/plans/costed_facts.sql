-- Shared definitions for the costing reference queries: the latest dictionary
-- row per source and placement, enriched delivery, buy-model cost, the budget
-- cap and fees.  Each query file refers to these names.
dict_latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT dictionary, placement_name, edited_at,
           trim(regexp_replace(campaign, '\s+', ' ', 'g')) AS campaign,
           trim(regexp_replace(vendor, '\s+', ' ', 'g')) AS vendor,
           country, environment, buy_model, buy_rate, placement_date, package,
           targeting, creative, serving, agency_fee_rate, programmatic_fee_rate,
           ad_rate, vendor_type, kpi, clickthrough_url,
           row_number() OVER (
             PARTITION BY dictionary, placement_name
             ORDER BY edited_at DESC,
                      trim(regexp_replace(campaign, '\s+', ' ', 'g')) ASC NULLS LAST,
                      trim(regexp_replace(vendor, '\s+', ' ', 'g')) ASC NULLS LAST) AS rn
    FROM placement_dictionary) WHERE rn = 1
),
enriched AS (
  SELECT a.source_key, a.pull_id, a.day, a.placement, a.ad_name, a.loaded_at,
         coalesce(a.impressions, 0) AS impressions, coalesce(a.clicks, 0) AS clicks,
         coalesce(a.net_cost, 0) AS reported_net_cost,
         coalesce(a.video_views, 0) AS video_views, coalesce(a.views_25, 0) AS views_25,
         coalesce(a.views_50, 0) AS views_50, coalesce(a.views_75, 0) AS views_75,
         coalesce(a.views_100, 0) AS views_100,
         coalesce(a.viewable_impressions, 0) AS viewable_impressions,
         coalesce(a.conversions, 0) AS conversions, coalesce(a.landing_pages, 0) AS landing_pages,
         coalesce(a.engagements, 0) AS engagements, coalesce(a.purchases, 0) AS purchases,
         coalesce(a.revenue, 0) AS revenue,
         d.campaign, d.vendor, d.country, d.environment, d.buy_model, d.buy_rate,
         d.placement_date, d.package, d.targeting, d.creative, d.serving,
         d.agency_fee_rate, d.programmatic_fee_rate, d.ad_rate, d.vendor_type, d.kpi,
         d.dictionary IS NOT NULL AS has_entry,
         d.campaign || '_' || d.vendor AS plan_key
  FROM ad_delivery a
  LEFT JOIN dict_latest d ON d.dictionary = a.source_key AND d.placement_name = a.placement
),
shared AS (
  SELECT e.*,
         CASE WHEN is_flat AND coalesce(flat_clicks, 0) <> 0 THEN clicks / flat_clicks ELSE 0 END AS click_share,
         CASE WHEN is_flat AND coalesce(flat_imps, 0) <> 0 THEN impressions / flat_imps ELSE 0 END AS imp_share
  FROM (
    SELECT *, coalesce(buy_model IN ('FLAT', 'Flat', 'FlatImp', 'FLATCount'), false) AS is_flat,
           sum(CASE WHEN buy_model IN ('FLAT', 'Flat', 'FlatImp', 'FLATCount') THEN clicks END)
             OVER (PARTITION BY placement, day) AS flat_clicks,
           sum(CASE WHEN buy_model IN ('FLAT', 'Flat', 'FlatImp', 'FLATCount') THEN impressions END)
             OVER (PARTITION BY placement, day) AS flat_imps
    FROM enriched) e
),
unit_priced AS (
  SELECT *,
         CASE buy_model
           WHEN 'CPM' THEN coalesce(buy_rate, 0) * impressions / 1000
           WHEN 'AV' THEN coalesce(buy_rate, 0) * impressions / 1000
           WHEN 'CPVM' THEN coalesce(buy_rate, 0) * viewable_impressions / 1000
           WHEN 'CPC' THEN coalesce(buy_rate, 0) * clicks
           WHEN 'CPV' THEN coalesce(buy_rate, 0) * video_views
           WHEN 'CPCV' THEN coalesce(buy_rate, 0) * views_100
           WHEN 'CPLP' THEN coalesce(buy_rate, 0) * landing_pages
           WHEN 'CPE' THEN coalesce(buy_rate, 0) * engagements
           WHEN 'CPA' THEN coalesce(buy_rate, 0) * conversions
         END AS unit_cost
  FROM shared
),
priced AS (
  SELECT *,
         coalesce(unit_cost,
           CASE
             WHEN buy_model IN ('FLAT', 'Flat') THEN
               CASE WHEN day = placement_date THEN coalesce(buy_rate, 0) * click_share ELSE 0 END
             WHEN buy_model = 'FlatImp' THEN
               CASE WHEN day = placement_date THEN coalesce(buy_rate, 0) * imp_share ELSE 0 END
             WHEN buy_model = 'FLATCount' THEN coalesce(buy_rate, 0) * click_share
           END,
           reported_net_cost) AS net_cost
  FROM unit_priced
),
budgets AS (
  SELECT plan_key, sum(CASE WHEN coalesce(uncapped, false) THEN 0 ELSE coalesce(planned_net_cost, 0) END) AS budget
  FROM budget_lines GROUP BY plan_key
),
daily AS (
  SELECT p.plan_key, p.day, sum(p.net_cost) AS day_total, b.budget
  FROM priced p JOIN budgets b ON b.plan_key = p.plan_key
  WHERE p.plan_key IS NOT NULL AND p.day IS NOT NULL AND b.budget > 0
  GROUP BY p.plan_key, p.day, b.budget
),
running AS (
  SELECT *, min(CASE WHEN cum > budget THEN day END) OVER (PARTITION BY plan_key) AS cross_day
  FROM (SELECT *, sum(day_total) OVER (PARTITION BY plan_key ORDER BY day
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
        FROM daily)
),
capped AS (
  SELECT p.*,
         CASE
           WHEN r.cross_day IS NULL OR p.day < r.cross_day THEN p.net_cost
           WHEN p.day = r.cross_day THEN p.net_cost - p.net_cost / r.day_total * (r.cum - r.budget)
           ELSE 0
         END AS net_cost_final
  FROM priced p LEFT JOIN running r ON r.plan_key = p.plan_key AND r.day = p.day
),
costed AS (
  SELECT *,
         coalesce(agency_fee_rate, 0) * net_cost_final AS agency_fee,
         coalesce(programmatic_fee_rate, 0) * net_cost_final AS programmatic_fee,
         net_cost_final + coalesce(agency_fee_rate, 0) * net_cost_final
           + coalesce(programmatic_fee_rate, 0) * net_cost_final AS total_cost
  FROM capped
)
