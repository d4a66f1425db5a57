-- Net quantity per user and exact ticker text; only the exact side 'venda' is a sale.
SELECT CAST(usuario_id AS BIGINT) AS usuario_id, ticker,
       SUM(CASE WHEN tipo_negociacao = 'venda' THEN -CAST(quantidade AS BIGINT)
                ELSE CAST(quantidade AS BIGINT) END) AS net_quantity,
       COUNT(*) AS trades
FROM sheet_trades
WHERE quantidade IS NOT NULL
GROUP BY CAST(usuario_id AS BIGINT), ticker
