-- Screen (ticker, day) pairs without a quote of that exact ticker on that day.
WITH f AS (
  SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, cotacao
  FROM fund_snapshots),
q AS (
  SELECT DISTINCT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day
  FROM quote_snapshots WHERE stock IS NOT NULL)
SELECT f.ticker, f.day, COUNT(*) AS "rows", bool_or(f.cotacao IS NULL) AS price_missing
FROM f
WHERE NOT EXISTS (SELECT 1 FROM q WHERE q.ticker = f.ticker AND q.day = f.day)
GROUP BY f.ticker, f.day
