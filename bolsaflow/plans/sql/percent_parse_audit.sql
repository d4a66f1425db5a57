-- Every distinct percent text per column with its fraction.
WITH long AS (
  UNPIVOT (SELECT divyield, mrg_ebit, mrg_liq, roic, roe, cresc_rec5a FROM fund_snapshots)
  ON divyield, mrg_ebit, mrg_liq, roic, roe, cresc_rec5a INTO NAME column_name VALUE text)
SELECT column_name, text,
       CAST(replace(replace(replace(text, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS value,
       COUNT(*) AS "rows"
FROM long WHERE text IS NOT NULL
GROUP BY column_name, text
