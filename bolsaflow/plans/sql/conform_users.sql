-- Silver users, unchanged but for the day of the stamp.
SELECT id, nome, email, CAST(timezone('UTC', _extracted_date) AS DATE) AS extracted_date FROM sheet_users
