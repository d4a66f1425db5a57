-- Key violations that would fail the silver or gold load.
WITH f AS (SELECT papel AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM fund_snapshots),
q AS (SELECT stock AS ticker, CAST(timezone('UTC', _extracted_date) AS DATE) AS day FROM quote_snapshots WHERE stock IS NOT NULL)
SELECT 'users_id_null' AS check_name, CAST(NULL AS VARCHAR) AS key, COUNT(*) AS "rows"
FROM sheet_users WHERE id IS NULL HAVING COUNT(*) > 0
UNION ALL
SELECT 'users_id_repeated', CAST(id AS VARCHAR), COUNT(*) FROM sheet_users WHERE id IS NOT NULL
GROUP BY id HAVING COUNT(*) > 1
UNION ALL
SELECT 'users_email_repeated', email, COUNT(*) FROM sheet_users WHERE email IS NOT NULL
GROUP BY email HAVING COUNT(*) > 1
UNION ALL
SELECT 'indicator_fanout', ticker || '|' || strftime(day, '%Y-%m-%d'), COUNT(*) FROM q
WHERE (ticker, day) IN (SELECT (ticker, day) FROM f)
GROUP BY ticker, day HAVING COUNT(*) > 1
UNION ALL
SELECT 'trade_fanout', ticker || '|' || strftime(day, '%Y-%m-%d'), COUNT(*) FROM f
WHERE (ticker, day) IN (SELECT (ticker, CAST(timezone('UTC', data_movimentacao) AS DATE)) FROM sheet_trades)
GROUP BY ticker, day HAVING COUNT(*) > 1
