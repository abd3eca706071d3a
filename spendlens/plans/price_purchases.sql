SELECT source_key, pull_id, day, placement,
       coalesce(purchases, 0) * 19.49 AS purchase_revenue,
       coalesce(purchases, 0) + coalesce(conversions, 0) AS total_purchases
FROM ad_delivery
