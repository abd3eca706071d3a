WITH n AS (SELECT DISTINCT placement FROM ad_delivery WHERE placement IS NOT NULL),
s1 AS (SELECT placement, CASE WHEN strpos(placement, '_') > 0 THEN left(placement, strpos(placement, '_') - 1) ELSE placement END AS campaign,
              CASE WHEN strpos(placement, '_') > 0 THEN substr(placement, strpos(placement, '_') + 1) END AS r1 FROM n),
s2 AS (SELECT *, CASE WHEN strpos(r1, '_') > 0 THEN left(r1, strpos(r1, '_') - 1) ELSE r1 END AS vendor,
                 CASE WHEN strpos(r1, '_') > 0 THEN substr(r1, strpos(r1, '_') + 1) END AS r2 FROM s1),
s3 AS (SELECT *, CASE WHEN strpos(r2, '_') > 0 THEN left(r2, strpos(r2, '_') - 1) ELSE r2 END AS country,
                 CASE WHEN strpos(r2, '_') > 0 THEN substr(r2, strpos(r2, '_') + 1) END AS rest FROM s2)
SELECT placement, campaign, vendor, country, rest FROM s3
