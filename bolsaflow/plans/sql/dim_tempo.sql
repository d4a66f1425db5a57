-- Date dimension over the calendar; ISO week with the calendar year.
WITH days AS (
  SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM fund_snapshots
  UNION SELECT CAST(timezone('UTC', _extracted_date) AS DATE) FROM quote_snapshots
  UNION SELECT snapshot_day FROM screen_pages
  UNION SELECT snapshot_day FROM quote_docs),
first_day AS (SELECT MIN(day) AS f FROM days),
spine AS (
  SELECT CAST(g AS DATE) AS data FROM first_day, generate_series(DATE '2010-01-01', first_day.f, INTERVAL 1 DAY) AS t(g)),
calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY data) AS BIGINT) AS id, data FROM spine
  UNION ALL
  SELECT CAST((SELECT COUNT(*) FROM spine) + row_number() OVER (ORDER BY day) AS BIGINT), day
  FROM days, first_day WHERE day > first_day.f)
SELECT id, data, CAST(year(data) AS BIGINT) AS ano, CAST(month(data) AS BIGINT) AS mes,
       CAST(day(data) AS BIGINT) AS dia, CAST(week(data) AS BIGINT) AS semana,
       CAST(quarter(data) AS BIGINT) AS trimestre,
       CAST(CASE WHEN month(data) <= 6 THEN 1 ELSE 2 END AS INTEGER) AS semestre,
       strftime(data, '%Y-%m-%d') AS data_str
FROM calendar
