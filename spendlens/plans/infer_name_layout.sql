WITH v AS (
  SELECT vendor AS name FROM budget_lines
  UNION SELECT value FROM recode_rules WHERE column_name = 'vendor'
  UNION SELECT new_value FROM recode_rules WHERE column_name = 'vendor'),
n AS (SELECT DISTINCT source_key, placement FROM ad_delivery WHERE placement IS NOT NULL),
t AS (SELECT source_key, placement, unnest(string_split(placement, '_')) AS name,
             generate_subscripts(string_split(placement, '_'), 1) AS pos FROM n),
h AS (SELECT source_key, pos, count(*) AS c FROM t
      WHERE name IN (SELECT name FROM v WHERE name IS NOT NULL AND name NOT IN ('nan', '0', 'None'))
      GROUP BY source_key, pos)
SELECT source_key, CAST(pos AS INTEGER) AS best_position, CAST(pos - 2 AS INTEGER) AS shift FROM (
  SELECT *, row_number() OVER (PARTITION BY source_key ORDER BY c DESC, pos) AS rn FROM h) WHERE rn = 1
