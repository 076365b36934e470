-- The documents that each collection takes, and those it refuses for lack of a key.
-- uses: minimum_rows, published_keys
SELECT
    served.table_name AS collection,
    count(row_key) AS written,
    count(published_keys.table_name) - written AS refused,
    written AS stored
FROM minimum_rows AS served
LEFT JOIN published_keys ON served.table_name = published_keys.table_name
GROUP BY collection
