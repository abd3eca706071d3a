WITH g AS (
  SELECT vendor,
         CASE WHEN sum(impressions) = 0 THEN NULL ELSE sum(clicks) / sum(impressions) END AS ctr,
         CASE WHEN sum(impressions) = 0 THEN NULL ELSE 1000 * sum(net_cost_final) / sum(impressions) END AS cpm
  FROM costed GROUP BY vendor),
s AS (SELECT avg(ctr) mc, stddev_samp(ctr) sc, avg(cpm) mm, stddev_samp(cpm) sm FROM g),
z AS (
  SELECT vendor, ctr, cpm,
         coalesce(CASE WHEN sc IS NULL OR sc = 0 THEN 0 ELSE (ctr - mc) / sc END, 0) AS z_ctr,
         coalesce(CASE WHEN sm IS NULL OR sm = 0 THEN 0 ELSE (cpm - mm) / sm END, 0) AS z_cpm
  FROM g, s)
SELECT vendor, ctr, cpm, z_ctr, z_cpm, 1.0 * z_ctr - 0.5 * z_cpm AS score FROM z
