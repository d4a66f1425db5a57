-- Trade sheets with unified spellings and the first reason why a trade can't be used.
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
  LEFT JOIN listed a ON a.ticker = n.spelled LEFT JOIN listed b ON b.ticker || 'F' = n.spelled)
SELECT id, usuario_id, tipo_ativo, coalesce(listed, spelled) AS ticker, data_movimentacao, quantidade, tipo_acao,
       tipo_negociacao,
       CASE WHEN usuario_id IS NULL THEN 'user' WHEN listed IS NULL THEN 'ticker'
            WHEN tipo_negociacao IS NULL OR tipo_negociacao NOT IN ('compra', 'venda') THEN 'side'
            WHEN quantidade IS NULL OR quantidade <= 0 THEN 'quantity'
            WHEN data_movimentacao IS NULL THEN 'day' END AS problem
FROM matched
