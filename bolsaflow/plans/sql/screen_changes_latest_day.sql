-- Tickers entering or leaving the screen on the latest fundamentals day.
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
fund AS (
  SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, cotacao, p_vp,
         CAST(replace(replace(replace(divyield, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS dividend_yield, ev_ebit, CAST(replace(replace(replace(roic, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS roic, p_l,
         liq2meses AS liquidez_2_meses, CAST(replace(replace(replace(cresc_rec5a, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS cres_rec_5a
  FROM fund_snapshots),
quote AS (
  SELECT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, close, name
  FROM quote_snapshots WHERE stock IS NOT NULL),
ind AS (
  SELECT f.ticker, f.day, c.id AS tempo_id, COALESCE(f.cotacao, q.close) AS cotacao, f.p_vp,
         f.dividend_yield, f.ev_ebit, f.roic, f.p_l, f.liquidez_2_meses, f.cres_rec_5a, q.name
  FROM fund f
  LEFT JOIN quote q ON q.ticker = f.ticker AND q.day = f.day
  LEFT JOIN calendar c ON c.data = f.day),
l AS (SELECT MAX(day) AS d FROM fund),
p AS (SELECT MAX(day) AS d FROM fund WHERE day < (SELECT d FROM l)),
now_pass AS (SELECT DISTINCT ticker FROM ind WHERE day = (SELECT d FROM l) AND liquidez_2_meses > 100000 AND cotacao > 0 AND ev_ebit > 0 AND p_vp < 1 AND roic > 0.1 AND p_l > 0 AND cres_rec_5a > 0),
before_pass AS (SELECT DISTINCT ticker FROM ind WHERE day = (SELECT d FROM p) AND liquidez_2_meses > 100000 AND cotacao > 0 AND ev_ebit > 0 AND p_vp < 1 AND roic > 0.1 AND p_l > 0 AND cres_rec_5a > 0)
SELECT ticker, 'entered' AS change FROM now_pass WHERE ticker NOT IN (SELECT ticker FROM before_pass)
UNION ALL
SELECT ticker, 'left' FROM before_pass WHERE ticker NOT IN (SELECT ticker FROM now_pass)
