-- Usable trades valued at their ticker's latest price up to the day of the trade.
WITH listed AS (
  SELECT upper(trim(papel)) AS ticker FROM fund_snapshots
  UNION SELECT upper(trim(stock)) FROM quote_snapshots WHERE stock IS NOT NULL),
numbered AS (
  SELECT row_number() OVER (ORDER BY usuario_id, _row, tipo_ativo, ticker, data_movimentacao, quantidade) AS id,
         TRY_CAST(usuario_id AS BIGINT) AS usuario_id, strip_accents(lower(trim(tipo_ativo))) AS tipo_ativo,
         upper(trim(ticker)) AS spelled, CAST(timezone('UTC', data_movimentacao) AS DATE) AS data_movimentacao,
         quantidade, upper(trim(tipo_acao)) AS tipo_acao,
         strip_accents(lower(trim(tipo_negociacao))) AS tipo_negociacao
  FROM sheet_trades),
matched AS (
  SELECT n.*, coalesce(a.ticker, b.ticker) AS listed FROM numbered n
  LEFT JOIN listed a ON a.ticker = n.spelled LEFT JOIN listed b ON b.ticker || 'F' = n.spelled),
usable AS (
  SELECT id, usuario_id, listed AS ticker, data_movimentacao, quantidade, tipo_negociacao FROM matched
  WHERE usuario_id IS NOT NULL AND listed IS NOT NULL AND tipo_negociacao IN ('compra', 'venda')
        AND quantidade > 0 AND data_movimentacao IS NOT NULL),
quoted AS (
  SELECT upper(trim(papel)) AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, cotacao AS price,
         'fundamentals' AS source FROM fund_snapshots
  UNION ALL
  SELECT upper(trim(stock)), CAST(timezone('UTC', _extracted_date) AS DATE), close, 'quotes' FROM quote_snapshots),
prices AS (
  SELECT * FROM quoted WHERE price > 0 AND isfinite(price) AND ticker IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY source, price DESC) = 1)
SELECT u.id, u.usuario_id, u.ticker, u.data_movimentacao,
       CASE WHEN tipo_negociacao = 'venda' THEN -quantidade ELSE quantidade END AS quantidade,
       p.price, p.day AS price_day, p.source, p.price * quantidade AS value
FROM usable u ASOF LEFT JOIN prices p ON u.ticker = p.ticker AND u.data_movimentacao >= p.day
