WITH d AS (SELECT DISTINCT doc_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is'))) AS term FROM documents),
q AS (SELECT DISTINCT item_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is'))) AS term FROM benchmark),
s AS (SELECT item_id, doc_id, sum(CASE WHEN regexp_full_match(term, '2[0-9]{5,}') THEN 7 ELSE 1 END) AS score
      FROM q JOIN d USING (term) GROUP BY item_id, doc_id)
SELECT item_id, doc_id, score FROM (SELECT *, max(score) OVER (PARTITION BY item_id) AS best FROM s)
WHERE score = best AND score > 0
