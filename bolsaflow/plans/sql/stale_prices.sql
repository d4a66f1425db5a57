-- Runs of five or more consecutive run days with an unchanged screen price per ticker.
WITH days AS (
  SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM fund_snapshots
  UNION SELECT CAST(timezone('UTC', _extracted_date) AS DATE) FROM quote_snapshots),
first_day AS (SELECT MIN(day) AS f FROM days),
spine AS (
  SELECT CAST(g AS DATE) AS data FROM first_day, generate_series(DATE '2010-01-01', first_day.f, INTERVAL 1 DAY) AS t(g)),
calendar AS (
  SELECT CAST(row_number() OVER (ORDER BY data) AS BIGINT) AS id, data FROM spine
  UNION ALL
  SELECT CAST((SELECT COUNT(*) FROM spine) + row_number() OVER (ORDER BY day) AS BIGINT), day
  FROM days, first_day WHERE day > first_day.f),
per_day AS (
  SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day,
         MIN(cotacao) AS lo, MAX(cotacao) AS hi, COUNT(cotacao) AS priced, COUNT(*) AS n
  FROM fund_snapshots GROUP BY 1, 2),
steady AS (
  SELECT p.ticker, p.day, p.lo AS cotacao, c.id AS tempo_id
  FROM per_day p JOIN calendar c ON c.data = p.day
  WHERE p.lo = p.hi AND p.priced = p.n),
islands AS (
  SELECT *, tempo_id - row_number() OVER (PARTITION BY ticker, cotacao ORDER BY tempo_id) AS grp FROM steady)
SELECT ticker, cotacao, MIN(day) AS start_day, MAX(day) AS end_day, COUNT(*) AS run_days
FROM islands GROUP BY ticker, cotacao, grp HAVING COUNT(*) >= 5
