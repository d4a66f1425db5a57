-- Silver trades with ids in sheet order (user id text, then position).
SELECT CAST(row_number() OVER (ORDER BY usuario_id, _row) AS BIGINT) AS id,
       CAST(usuario_id AS BIGINT) AS usuario_id, tipo_ativo, ticker,
       CAST(timezone('UTC', data_movimentacao) AS DATE) AS data_movimentacao, quantidade,
       tipo_acao, tipo_negociacao, CAST(timezone('UTC', _extracted_date) AS DATE) AS extracted_date
FROM sheet_trades
