-- User dimension: distinct (nome, email) ranked by sort order with NULL last.
SELECT CAST(row_number() OVER (ORDER BY nome NULLS LAST, email NULLS LAST) AS BIGINT) AS id, nome, email
FROM (SELECT DISTINCT nome, email FROM sheet_users)
