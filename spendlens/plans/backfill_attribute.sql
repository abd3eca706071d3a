WITH ads AS (SELECT DISTINCT placement, ad_name FROM ad_delivery WHERE placement IS NOT NULL AND ad_name IS NOT NULL),
with_url AS (SELECT placement_name, clickthrough_url AS url FROM placement_dictionary
             WHERE NOT coalesce(trim(clickthrough_url) IN ('', '0'), true)),
ad_url AS (SELECT a.ad_name, min(w.url) AS url FROM ads a JOIN with_url w ON w.placement_name = a.placement GROUP BY a.ad_name),
placement_url AS (SELECT a.placement, min(u.url) AS fill FROM ads a JOIN ad_url u ON u.ad_name = a.ad_name GROUP BY a.placement)
SELECT d.dictionary, d.placement_name, d.edited_at,
       CASE WHEN coalesce(trim(d.clickthrough_url) IN ('', '0'), true) THEN coalesce(p.fill, d.clickthrough_url)
            ELSE d.clickthrough_url END AS clickthrough_url
FROM placement_dictionary d LEFT JOIN placement_url p ON p.placement = d.placement_name
