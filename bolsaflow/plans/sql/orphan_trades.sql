-- Trade sheets whose user id is not listed in the users sheet.
SELECT CAST(usuario_id AS BIGINT) AS usuario_id, COUNT(*) AS trades,
       MAX(CAST(timezone('UTC', _extracted_date) AS DATE)) AS extracted_date
FROM sheet_trades
WHERE CAST(usuario_id AS BIGINT) NOT IN (SELECT id FROM sheet_users WHERE id IS NOT NULL)
GROUP BY CAST(usuario_id AS BIGINT)
