-- Tickers landed more than once for one day in either feed; identical when all rows are equal.
WITH f AS (
  SELECT 'fundamentals' AS feed, papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day,
         COUNT(*) AS n, COUNT(DISTINCT fund_snapshots) AS variants
  FROM fund_snapshots GROUP BY 1, 2, 3),
q AS (
  SELECT 'quotes' AS feed, stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day,
         COUNT(*) AS n, COUNT(DISTINCT quote_snapshots) AS variants
  FROM quote_snapshots WHERE stock IS NOT NULL GROUP BY 1, 2, 3)
SELECT feed, ticker, day, n::BIGINT AS "rows", variants = 1 AS identical
FROM (SELECT * FROM f UNION ALL SELECT * FROM q) WHERE n >= 2
