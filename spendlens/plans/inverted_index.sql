WITH p AS (SELECT DISTINCT doc_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is'))) AS term FROM documents)
SELECT term, list_sort(list(doc_id)) AS doc_ids, count(*) AS df FROM p GROUP BY term
