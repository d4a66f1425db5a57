-- Trades, priced trades, value and sales per trade day.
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
trades AS (
  SELECT CAST(row_number() OVER (ORDER BY usuario_id, _row) AS BIGINT) AS id,
         CAST(usuario_id AS BIGINT) AS usuario_id, tipo_ativo, ticker,
         CAST(timezone('UTC', data_movimentacao) AS DATE) AS trade_day, quantidade, tipo_acao,
         tipo_negociacao
  FROM sheet_trades),
priced AS (
  SELECT t.*, c.id AS tempo_id, i.cotacao, i.p_vp, i.dividend_yield, i.ev_ebit, i.roic, i.p_l,
         i.liquidez_2_meses, i.cres_rec_5a, i.ticker IS NOT NULL AS has_indicator,
         CASE WHEN t.tipo_negociacao = 'venda' THEN -t.quantidade ELSE t.quantidade END AS signed_qty,
         i.cotacao * t.quantidade AS valor_total
  FROM trades t
  LEFT JOIN calendar c ON c.data = t.trade_day
  LEFT JOIN ind i ON i.ticker = t.ticker AND i.tempo_id = c.id)
SELECT trade_day, COUNT(*) AS trades, COUNT(valor_total) AS priced, SUM(valor_total) AS total_value,
       COUNT(*) FILTER (WHERE tipo_negociacao = 'venda') AS sells
FROM priced GROUP BY trade_day
