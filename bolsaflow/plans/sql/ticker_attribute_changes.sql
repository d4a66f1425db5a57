-- Tickers with several rows in the stock dimension.
WITH combos AS (SELECT DISTINCT stock AS ticker, name, logo, sector, type FROM quote_snapshots WHERE stock IS NOT NULL),
v AS (SELECT ticker, COUNT(*) AS versions, COUNT(DISTINCT name) AS names FROM combos GROUP BY ticker HAVING COUNT(*) >= 2),
span AS (SELECT stock AS ticker, MIN(CAST(timezone('UTC', _extracted_date) AS DATE)) AS first_day,
                MAX(CAST(timezone('UTC', _extracted_date) AS DATE)) AS last_day
         FROM quote_snapshots WHERE stock IS NOT NULL GROUP BY stock)
SELECT v.ticker, v.versions, v.names, span.first_day, span.last_day FROM v JOIN span USING (ticker)
