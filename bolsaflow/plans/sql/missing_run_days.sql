-- Days strictly between the first and last run day on which no run happened.
WITH days AS (
  SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM fund_snapshots
  UNION SELECT CAST(timezone('UTC', _extracted_date) AS DATE) FROM quote_snapshots
  UNION SELECT snapshot_day FROM screen_pages
  UNION SELECT snapshot_day FROM quote_docs),
span AS (SELECT MIN(day) AS a, MAX(day) AS b FROM days),
between_days AS (
  SELECT CAST(g AS DATE) AS day FROM span, generate_series(span.a + 1, span.b - 1, INTERVAL 1 DAY) AS t(g)),
per_day AS (
  SELECT CAST(timezone('UTC', data_movimentacao) AS DATE) AS day, COUNT(*) AS n FROM sheet_trades GROUP BY 1)
SELECT b.day, isodow(b.day) IN (6, 7) AS weekend, COALESCE(p.n, 0)::BIGINT AS trades
FROM between_days b LEFT JOIN per_day p ON p.day = b.day
WHERE b.day NOT IN (SELECT day FROM days)
