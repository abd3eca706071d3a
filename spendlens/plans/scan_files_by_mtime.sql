WITH r AS (SELECT * FROM report_lines
           WHERE modified_at >= TIMESTAMP '2024-01-01' AND modified_at < TIMESTAMP '2024-07-01'),
newest AS (
  SELECT source_key, file_id FROM (SELECT DISTINCT source_key, file_id, modified_at FROM r)
  QUALIFY row_number() OVER (PARTITION BY source_key ORDER BY modified_at DESC, file_id DESC) = 1)
SELECT r.source_key, r.file_id, file_name, modified_at, line_no, line
FROM r JOIN newest n ON n.source_key = r.source_key AND n.file_id = r.file_id
