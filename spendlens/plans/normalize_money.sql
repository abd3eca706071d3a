WITH r AS (SELECT plan_key, budget_text, regexp_replace(budget_text, '[\$,\s]', '', 'g') AS raw FROM budget_lines),
p AS (SELECT *, lower(regexp_extract(raw, '([kKmM])$', 1)) AS suffix, regexp_replace(raw, '[kKmM]$', '') AS digits FROM r)
SELECT plan_key, budget_text,
       CASE WHEN regexp_matches(digits, '^[+-]?(\d+(\.\d*)?|\.\d+)$')
            THEN CAST(digits AS DOUBLE) * CASE suffix WHEN 'k' THEN 1000 WHEN 'm' THEN 1000000 ELSE 1 END END AS amount
FROM p
