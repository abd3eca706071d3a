SELECT title, month, country_code, mau, sources FROM market_audience
WHERE month BETWEEN DATE '2024-01-01' AND DATE '2024-03-01' AND device = 'Total' AND platform = 'Total'
  AND country_code IN ('ZZ')
