WITH u AS (SELECT conv_id, CAST(turn AS BIGINT) AS turn, coalesce(text, '') AS t FROM conversations WHERE role = 'user'),
f AS (
  SELECT *, regexp_matches(rtrim(t), '\?$') AS qm,
         regexp_matches(t, '^\s*(what|how|why|when|where|which|who)\b', 'i') AS qw,
         regexp_matches(t, '^\s*(is|are|can|does|do|should)\b', 'i') AS aux FROM u),
s AS (
  SELECT conv_id, turn,
         (CASE WHEN qm THEN 1.5 ELSE 0 END) + (CASE WHEN qw THEN 1.2 ELSE 0 END)
           + (CASE WHEN aux THEN 0.6 ELSE 0 END) + (CASE WHEN qm AND qw THEN 0.6 ELSE 0 END) AS ask,
         CASE WHEN regexp_matches(t, '\b(create|make|build|add)\b', 'i') THEN 1.4 ELSE 0 END AS cr,
         CASE WHEN regexp_matches(t, '\b(edit|change|update|rename)\b', 'i') THEN 1.2 ELSE 0 END AS ed,
         CASE WHEN regexp_matches(t, '\b(run|execute)\b', 'i') THEN 1.0 ELSE 0 END AS ru,
         CASE WHEN regexp_matches(t, '\b(find|search|show)\b', 'i') THEN 0.8 ELSE 0 END AS se
  FROM f),
b AS (SELECT *, greatest(ask, cr, ed, ru, se) AS best FROM s)
SELECT conv_id, turn,
       CASE WHEN best <= 0 THEN 'other' WHEN ask = best THEN 'ask' WHEN cr = best THEN 'create'
            WHEN ed = best THEN 'edit' WHEN ru = best THEN 'run' ELSE 'search' END AS intent,
       0.35 + 0.3 * least(best, 2) AS confidence
FROM b
