WITH t AS (
  SELECT response_id, json_transform(body, '{"entity_id":"VARCHAR","start_date":"VARCHAR","metrics":{"impressions":["VARCHAR"],"clicks":["VARCHAR"],"spend_micros":["VARCHAR"]}}') AS j
  FROM api_responses WHERE kind = 'series' AND json_valid(body)),
n AS (SELECT response_id, j, greatest(len(coalesce(j.metrics.impressions, [])), len(coalesce(j.metrics.clicks, [])),
                                      len(coalesce(j.metrics.spend_micros, []))) AS n FROM t),
i AS (SELECT response_id, j, unnest(range(n)) AS i FROM n)
SELECT response_id, j.entity_id AS entity_id, CAST(TRY_CAST(j.start_date AS DATE) + CAST(i AS INTEGER) AS DATE) AS day,
       CAST(TRY_CAST(trim(j.metrics.impressions[i + 1]) AS DOUBLE) AS BIGINT) AS impressions,
       CAST(TRY_CAST(trim(j.metrics.clicks[i + 1]) AS DOUBLE) AS BIGINT) AS clicks,
       TRY_CAST(trim(j.metrics.spend_micros[i + 1]) AS DOUBLE) / 1000000.0 AS spend
FROM i
