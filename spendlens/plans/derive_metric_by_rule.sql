SELECT source_key, pull_id, day, placement, views_100, video_views,
       CASE WHEN m1 OR m2 THEN
              coalesce(CASE WHEN m1 THEN views_100 END, CASE WHEN m2 THEN video_views END, 0)
              * CASE WHEN m2 THEN 0.95 ELSE 1.0 END
            ELSE 0.0 END AS derived_completions
FROM (SELECT *, coalesce(contains(placement, '_CPCV_'), false) AS m1,
                coalesce(contains(placement, '_CTV_'), false) AS m2
      FROM ad_delivery)
