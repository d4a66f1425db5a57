-- Calendar: every day from 2010-01-01 to the first run day, then one row per later run day.
WITH days AS (
  SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM fund_snapshots
  UNION SELECT CAST(timezone('UTC', _extracted_date) AS DATE) FROM quote_snapshots
  UNION SELECT snapshot_day FROM screen_pages
  UNION SELECT snapshot_day FROM quote_docs),
first_day AS (SELECT MIN(day) AS f FROM days),
spine AS (
  SELECT CAST(g AS DATE) AS data FROM first_day, generate_series(DATE '2010-01-01', first_day.f, INTERVAL 1 DAY) AS t(g))
SELECT CAST(row_number() OVER (ORDER BY data) AS BIGINT) AS id, data FROM spine
UNION ALL
SELECT CAST((SELECT COUNT(*) FROM spine) + row_number() OVER (ORDER BY day) AS BIGINT), day
FROM days, first_day WHERE day > first_day.f
