SELECT title, month, coalesce(country_code, 'unknown') AS country_code, mau, list_sort(sources) AS sources
FROM market_audience
WHERE regexp_replace(lower(title), '[^a-z0-9]+', '-', 'g') IN (
  SELECT regexp_replace(lower(title_name), '[^a-z0-9]+', '-', 'g') FROM title_observations WHERE title_name IS NOT NULL)
