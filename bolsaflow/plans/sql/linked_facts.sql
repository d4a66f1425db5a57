-- Trades with the id of their user in the user dimension and the stock version valid on their day.
WITH quoted AS (
  SELECT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day,
         nfc_normalize(trim(name)) AS name, nfc_normalize(trim(logo)) AS logo,
         nfc_normalize(trim(sector)) AS sector, nfc_normalize(trim(type)) AS type
  FROM quote_snapshots WHERE stock IS NOT NULL),
daily AS (
  SELECT * FROM quoted
  QUALIFY row_number() OVER (PARTITION BY ticker, day ORDER BY name NULLS LAST, logo NULLS LAST,
                             sector NULLS LAST, type NULLS LAST) = 1),
filled AS (
  SELECT ticker, day, last_value(name IGNORE NULLS) OVER w AS name, last_value(logo IGNORE NULLS) OVER w AS logo,
         last_value(sector IGNORE NULLS) OVER w AS sector, last_value(type IGNORE NULLS) OVER w AS type
  FROM daily WINDOW w AS (PARTITION BY ticker ORDER BY day)),
compared AS (
  SELECT *, row_number() OVER w = 1 OR lag(name) OVER w IS DISTINCT FROM name OR lag(logo) OVER w IS DISTINCT FROM logo
            OR lag(sector) OVER w IS DISTINCT FROM sector OR lag(type) OVER w IS DISTINCT FROM type AS starts
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY day)),
versions AS (
  SELECT row_number() OVER (ORDER BY ticker, day) AS id, ticker, name, sector, type, day AS valid_from,
         lead(day) OVER (PARTITION BY ticker ORDER BY day) AS next_from
  FROM compared WHERE starts),
people AS (
  SELECT row_number() OVER (ORDER BY nome NULLS LAST, email NULLS LAST) AS id, nome, email
  FROM (SELECT DISTINCT nome, email FROM sheet_users)),
keys AS (
  SELECT u.id AS usuario_id, min(p.id) AS user_key FROM sheet_users u
  JOIN people p ON u.nome IS NOT DISTINCT FROM p.nome AND u.email IS NOT DISTINCT FROM p.email GROUP BY u.id),
trades AS (
  SELECT row_number() OVER (ORDER BY usuario_id, _row) AS id, CAST(usuario_id AS BIGINT) AS usuario_id, ticker,
         CAST(timezone('UTC', data_movimentacao) AS DATE) AS data_movimentacao,
         CASE WHEN tipo_negociacao = 'venda' THEN -quantidade ELSE quantidade END AS quantidade
  FROM sheet_trades)
SELECT t.*, k.user_key, v.id AS stock_id, v.name, v.sector, v.type
FROM trades t LEFT JOIN keys k USING (usuario_id)
LEFT JOIN versions v ON v.ticker = t.ticker AND t.data_movimentacao >= v.valid_from
                        AND (v.next_from IS NULL OR t.data_movimentacao < v.next_from)
