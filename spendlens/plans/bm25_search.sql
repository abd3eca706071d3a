WITH toks AS (SELECT doc_id, list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is')) AS tokens FROM documents),
post AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, unnest(tokens) AS term FROM toks) GROUP BY doc_id, term),
lens AS (SELECT doc_id, len(tokens) AS length FROM toks),
dfs AS (SELECT term, count(*) AS df FROM post GROUP BY term),
stats AS (SELECT count(*) AS n, avg(length) AS avg_len FROM lens),
tfidf AS (SELECT p.doc_id, p.term, p.tf / l.length * ln(((SELECT n FROM stats) + 1e-6) / (f.df + 1e-6)) AS weight
          FROM post p JOIN lens l USING (doc_id) JOIN dfs f USING (term)),
qpost AS (SELECT item_id, term, count(*) AS qtf FROM (SELECT item_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[\p{L}\p{N}]+'), lambda x: x NOT IN ('a', 'an', 'and', 'the', 'of', 'to', 'in', 'is'))) AS term FROM benchmark) GROUP BY item_id, term),
cos AS (
  SELECT item_id, doc_id, dot / (qn * dn) AS score FROM (
    SELECT q.item_id, w.doc_id, sum(q.qw * w.weight) AS dot FROM
      (SELECT item_id, term, qtf * ln(((SELECT n FROM stats) + 1e-6) / (df + 1e-6)) AS qw FROM qpost JOIN dfs USING (term)) q
      JOIN tfidf w USING (term) GROUP BY q.item_id, w.doc_id) x
  JOIN (SELECT item_id, sqrt(sum(power(qtf * ln(((SELECT n FROM stats) + 1e-6) / (df + 1e-6)), 2))) AS qn
        FROM qpost JOIN dfs USING (term) GROUP BY item_id) USING (item_id)
  JOIN (SELECT doc_id, sqrt(sum(weight * weight)) AS dn FROM tfidf GROUP BY doc_id) USING (doc_id)),
bm AS (
  SELECT q.item_id, p.doc_id,
         sum(ln(1 + ((SELECT n FROM stats) - f.df + 0.5) / (f.df + 0.5)) * p.tf * 2.5
             / (p.tf + 1.5 * (1 - 0.75 + 0.75 * l.length / (SELECT avg_len FROM stats)))) AS score
  FROM qpost q JOIN post p USING (term) JOIN dfs f USING (term) JOIN lens l USING (doc_id)
  GROUP BY q.item_id, p.doc_id)
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY round(score, 10) DESC, doc_id) AS rank FROM bm WHERE score > 0)
WHERE rank <= 5
