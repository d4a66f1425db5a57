-- Stock dimension over the whole quote history, ids by sort order with NULL last.
SELECT CAST(row_number() OVER (ORDER BY ticker NULLS LAST, name NULLS LAST, logo NULLS LAST,
                                 sector NULLS LAST, type NULLS LAST) AS BIGINT) AS id,
       ticker, name, logo, sector, type
FROM (SELECT DISTINCT stock AS ticker, name, logo, sector, type FROM quote_snapshots)
