-- Versions of every ticker's name, logo, sector and type with their valid days.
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
  FROM filled WINDOW w AS (PARTITION BY ticker ORDER BY day))
SELECT ticker, name, logo, sector, type, day AS valid_from,
       CAST(lead(day) OVER (PARTITION BY ticker ORDER BY day) - 1 AS DATE) AS valid_to
FROM compared WHERE starts
