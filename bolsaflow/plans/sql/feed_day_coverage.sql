-- Rows, pages and documents landed per run day.
WITH fr AS (SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day, COUNT(*) AS n FROM fund_snapshots GROUP BY 1),
qr AS (SELECT CAST(timezone('UTC', _extracted_date) AS DATE) AS day, COUNT(*) AS n FROM quote_snapshots GROUP BY 1),
pu AS (SELECT snapshot_day AS day, url, COUNT(*) AS n FROM screen_pages GROUP BY 1, 2),
du AS (SELECT snapshot_day AS day, url, COUNT(*) AS n FROM quote_docs GROUP BY 1, 2),
days AS (SELECT day FROM fr UNION SELECT day FROM qr UNION SELECT day FROM pu UNION SELECT day FROM du)
SELECT d.day,
       COALESCE((SELECT n FROM fr WHERE fr.day = d.day), 0)::BIGINT AS fund_rows,
       COALESCE((SELECT n FROM qr WHERE qr.day = d.day), 0)::BIGINT AS quote_rows,
       (SELECT COUNT(*) FROM pu WHERE pu.day = d.day)::BIGINT AS pages,
       (SELECT COUNT(*) FROM du WHERE du.day = d.day)::BIGINT AS docs,
       ((SELECT COUNT(*) FROM pu WHERE pu.day = d.day AND pu.n > 1)
        + (SELECT COUNT(*) FROM du WHERE du.day = d.day AND du.n > 1))::BIGINT AS refetched
FROM days d
