-- Listed users without any trade row.
SELECT u.id, u.nome, u.email
FROM sheet_users u
WHERE u.id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM sheet_trades t WHERE t.usuario_id = CAST(u.id AS VARCHAR))
