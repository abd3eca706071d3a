SELECT obs_id, publishers[1] AS first_publisher, developers[1] AS first_developer,
       genres[1].description AS first_genre, price_cents / 100.0 AS price,
       CASE WHEN trim(release.date) <> '' THEN CAST(try_strptime(trim(release.date), '%-d %b, %Y') AS DATE) END AS release_date
FROM title_observations
