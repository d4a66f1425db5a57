-- Value of every user's holdings on the last run day of each month.
WITH statements AS (
  SELECT max(CAST(timezone('UTC', _extracted_date) AS DATE)) AS day FROM fund_snapshots
  GROUP BY date_trunc('month', timezone('UTC', _extracted_date))),
positions AS (
  SELECT CAST(t.usuario_id AS BIGINT) AS usuario_id, t.ticker, s.day,
         sum(CASE WHEN tipo_negociacao = 'venda' THEN -quantidade ELSE quantidade END) AS position
  FROM sheet_trades t JOIN statements s ON CAST(timezone('UTC', t.data_movimentacao) AS DATE) <= s.day
  WHERE quantidade IS NOT NULL GROUP BY ALL),
feeds AS (
  SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, cotacao, NULL AS close FROM fund_snapshots
  UNION ALL SELECT stock, CAST(timezone('UTC', _extracted_date) AS DATE), NULL, close FROM quote_snapshots),
daily AS (
  SELECT ticker, day, coalesce(max(cotacao), max(close)) AS price FROM feeds GROUP BY ALL HAVING price IS NOT NULL),
valued AS (
  SELECT p.*, d.price FROM positions p ASOF LEFT JOIN daily d ON p.ticker = d.ticker AND p.day >= d.day)
SELECT usuario_id, day, count(*) FILTER (position <> 0) AS holdings,
       count(*) FILTER (position <> 0 AND price IS NULL) AS unpriced,
       CASE WHEN abs(coalesce(sum(position * price), 0)) < 0.005 THEN 0.0
            ELSE sum(position * price) END::DOUBLE AS value
FROM valued GROUP BY ALL
