-- Mean price growth over the 20 run days after each day, for all and for screened tickers.
WITH fund AS (
  SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, *,
         CAST(replace(replace(replace(roic, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS roic_share,
         CAST(replace(replace(replace(cresc_rec5a, '.', ''), ',', '.'), '%', '') AS DOUBLE) / 100 AS growth_share
  FROM fund_snapshots),
quote AS (
  SELECT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day, max(close) AS close
  FROM quote_snapshots GROUP BY ALL),
priced AS (
  SELECT f.ticker, f.day, max(coalesce(f.cotacao, q.close)) AS price,
         coalesce(bool_or(liq2meses > 100000 AND coalesce(f.cotacao, q.close) > 0 AND ev_ebit > 0 AND p_vp < 1
                          AND roic_share > 0.1 AND p_l > 0 AND growth_share > 0), false) AS hit
  FROM fund f LEFT JOIN quote q ON q.ticker = f.ticker AND q.day = f.day GROUP BY ALL),
days AS (
  SELECT day, lead(day, 20) OVER (ORDER BY day) AS exit_day FROM (SELECT DISTINCT day FROM fund)),
grown AS (
  SELECT d.day, d.exit_day, a.ticker, a.hit, arg_max(b.price, b.day) / any_value(a.price) AS growth
  FROM days d JOIN priced a ON a.day = d.day AND a.price > 0
  JOIN priced b ON b.ticker = a.ticker AND b.price > 0 AND b.day BETWEEN d.day AND d.exit_day
  GROUP BY ALL)
SELECT d.day, d.exit_day, count(g.ticker) AS tickers, avg(g.growth) AS growth,
       count(*) FILTER (g.hit) AS hits, avg(g.growth) FILTER (g.hit) AS hit_growth
FROM days d LEFT JOIN grown g ON g.day = d.day WHERE d.exit_day IS NOT NULL GROUP BY ALL
