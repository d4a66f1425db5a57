-- Trade-type dimension, ids by sort order with NULL last.
SELECT CAST(row_number() OVER (ORDER BY tipo_ativo NULLS LAST, tipo_acao NULLS LAST,
                                 tipo_negociacao NULLS LAST) AS BIGINT) AS id,
       tipo_ativo, tipo_acao, tipo_negociacao
FROM (SELECT DISTINCT tipo_ativo, tipo_acao, tipo_negociacao FROM sheet_trades)
