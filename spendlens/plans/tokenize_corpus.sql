SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is')) AS tokens FROM documents
