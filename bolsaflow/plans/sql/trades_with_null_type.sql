-- Trades with a missing type column, ids as in the silver trades.
WITH t AS (
  SELECT CAST(row_number() OVER (ORDER BY usuario_id, _row) AS BIGINT) AS id,
         tipo_ativo, tipo_acao, tipo_negociacao FROM sheet_trades)
SELECT id, tipo_ativo, tipo_acao, tipo_negociacao FROM t
WHERE tipo_ativo IS NULL OR tipo_acao IS NULL OR tipo_negociacao IS NULL
