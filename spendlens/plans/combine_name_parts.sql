SELECT placement,
       coalesce(nullif(string_split(placement, '_')[1], ''), '0') || '-' ||
       coalesce(nullif(string_split(placement, '_')[3], ''), '0') AS market
FROM (SELECT DISTINCT placement FROM ad_delivery WHERE placement IS NOT NULL)
