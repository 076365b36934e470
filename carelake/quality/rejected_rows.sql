-- Every landed row that cleaning drops, with its reason.
-- uses: assessed_rows
SELECT * FROM assessed_rows WHERE reason IS NOT NULL
