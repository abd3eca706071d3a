SELECT title_name,
       CASE WHEN coalesce(regexp_matches(lower(title_name), 'soundtrack|wallpaper|editor|studio|sdk'), false)
            THEN 'Non-Game' ELSE 'Game' END AS category
FROM (SELECT DISTINCT title_name FROM title_observations)
