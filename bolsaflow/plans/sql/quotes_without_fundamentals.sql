-- Quoted (ticker, day) pairs the screen did not list, with their sorted types.
WITH q AS (
  SELECT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, type
  FROM quote_snapshots WHERE stock IS NOT NULL),
f AS (
  SELECT DISTINCT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day
  FROM fund_snapshots)
SELECT q.ticker, q.day, COUNT(*) AS "rows",
       COALESCE(array_to_string(list_sort(list_distinct(list(q.type) FILTER (WHERE q.type IS NOT NULL))), ','), '') AS types
FROM q
WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.ticker = q.ticker AND f.day = q.day)
GROUP BY q.ticker, q.day
