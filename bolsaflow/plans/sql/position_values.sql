-- Net positions valued at each ticker's latest non-NULL indicator price.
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
pos AS (
  SELECT CAST(usuario_id AS BIGINT) AS usuario_id, ticker,
         SUM(CASE WHEN tipo_negociacao = 'venda' THEN -CAST(quantidade AS BIGINT) ELSE CAST(quantidade AS BIGINT) END) AS net_quantity
  FROM sheet_trades WHERE quantidade IS NOT NULL GROUP BY 1, 2),
last_day AS (SELECT ticker, MAX(day) AS d FROM ind WHERE cotacao IS NOT NULL GROUP BY ticker),
price AS (SELECT i.ticker, MAX(i.cotacao) AS price, l.d AS price_day
          FROM ind i JOIN last_day l ON l.ticker = i.ticker AND l.d = i.day
          WHERE i.cotacao IS NOT NULL GROUP BY i.ticker, l.d)
SELECT pos.usuario_id, pos.ticker, pos.net_quantity::BIGINT AS net_quantity, price.price, price.price_day,
       pos.net_quantity * price.price AS value
FROM pos LEFT JOIN price ON price.ticker = pos.ticker
