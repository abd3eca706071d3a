WITH c AS (SELECT *, date_diff('day', day, DATE '2024-06-30') AS age FROM costed),
p AS (SELECT * FROM (VALUES ('all'), ('last_7'), ('prior_7')) t(period))
SELECT c.campaign, p.period,
       sum(CASE WHEN p.period = 'all' OR (p.period = 'last_7' AND age BETWEEN 1 AND 7)
                  OR (p.period = 'prior_7' AND age BETWEEN 8 AND 14) THEN impressions ELSE 0 END) AS impressions,
       sum(CASE WHEN p.period = 'all' OR (p.period = 'last_7' AND age BETWEEN 1 AND 7)
                  OR (p.period = 'prior_7' AND age BETWEEN 8 AND 14) THEN clicks ELSE 0 END) AS clicks,
       sum(CASE WHEN p.period = 'all' OR (p.period = 'last_7' AND age BETWEEN 1 AND 7)
                  OR (p.period = 'prior_7' AND age BETWEEN 8 AND 14) THEN net_cost_final ELSE 0 END) AS net_cost_final
FROM c, p GROUP BY c.campaign, p.period
