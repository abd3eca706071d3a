WITH cells AS (
  SELECT 'campaign' AS column_name, campaign AS value, 1 AS d, 0 AS b FROM placement_dictionary
  UNION ALL SELECT 'vendor', vendor, 1, 0 FROM placement_dictionary
  UNION ALL SELECT 'campaign', campaign, 0, 1 FROM budget_lines
  UNION ALL SELECT 'vendor', vendor, 0, 1 FROM budget_lines
), spelled AS (
  SELECT *, trim(regexp_replace(value, '[\t-\r\x{85}\p{Z}]+', ' ', 'g')) AS spelling FROM cells WHERE value IS NOT NULL
), ranked AS (
  SELECT column_name, spelling, row_number() OVER (
           PARTITION BY column_name, lower(spelling)
           ORDER BY sum(b) DESC, CASE WHEN sum(b) > 0 THEN 0 ELSE sum(d) END DESC, spelling) AS place
  FROM spelled WHERE spelling <> '' GROUP BY column_name, spelling
)
SELECT s.column_name, s.value, r.spelling AS new_value, sum(s.d) AS dictionary_rows
FROM spelled s JOIN ranked r ON r.place = 1 AND r.column_name = s.column_name AND lower(r.spelling) = lower(s.spelling)
WHERE s.value <> r.spelling AND NOT EXISTS (
  SELECT 1 FROM recode_rules x WHERE x.function = 'Exact' AND x.column_name = s.column_name AND x.value = s.value)
GROUP BY s.column_name, s.value, r.spelling HAVING sum(s.d) > 0
