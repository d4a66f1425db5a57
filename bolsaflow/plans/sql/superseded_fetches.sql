-- Payloads replaced by a later fetch of the same url and day.
WITH p AS (
  SELECT 'pages' AS source, page_id AS payload_id, url, snapshot_day, fetched_at FROM screen_pages
  UNION ALL
  SELECT 'docs', doc_id, url, snapshot_day, fetched_at FROM quote_docs),
ranked AS (
  SELECT *, first_value(payload_id) OVER (
           PARTITION BY source, url, snapshot_day ORDER BY fetched_at DESC, payload_id DESC) AS replaced_by
  FROM p)
SELECT source, payload_id, url, snapshot_day, fetched_at, replaced_by
FROM ranked WHERE payload_id <> replaced_by
