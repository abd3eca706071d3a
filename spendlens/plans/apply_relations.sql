WITH keys AS (
  SELECT 'stored' AS origin, trim(regexp_replace(campaign, '\s+', ' ', 'g')) AS campaign FROM budget_lines
  UNION ALL
  SELECT 'seen', trim(regexp_replace(campaign, '\s+', ' ', 'g')) FROM placement_dictionary),
stored AS (SELECT DISTINCT campaign FROM keys WHERE origin = 'stored' AND campaign IS NOT NULL),
new AS (SELECT DISTINCT campaign FROM keys WHERE origin = 'seen' AND campaign IS NOT NULL
        AND campaign NOT IN (SELECT campaign FROM stored)),
allkeys AS (SELECT campaign FROM stored UNION ALL SELECT campaign FROM new),
s1 AS (SELECT campaign, CASE WHEN strpos(campaign, '-') > 0 THEN left(campaign, strpos(campaign, '-') - 1) ELSE campaign END AS brand,
              CASE WHEN strpos(campaign, '-') > 0 THEN substr(campaign, strpos(campaign, '-') + 1) END AS r1 FROM allkeys),
relation AS (
SELECT campaign, brand,
       CASE WHEN strpos(r1, '-') > 0 THEN left(r1, strpos(r1, '-') - 1) ELSE r1 END AS flight,
       CASE WHEN strpos(r1, '-') > 0 THEN substr(r1, strpos(r1, '-') + 1) END AS code
FROM s1)
SELECT d.dictionary, d.placement_name, d.edited_at, d.campaign, r.brand, r.flight, r.code
FROM (SELECT dictionary, placement_name, edited_at, trim(regexp_replace(campaign, '\s+', ' ', 'g')) AS campaign
      FROM placement_dictionary) d
LEFT JOIN relation r ON r.campaign = d.campaign
