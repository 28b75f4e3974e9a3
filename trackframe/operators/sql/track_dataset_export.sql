-- Rows written by the dataset export: one per credit row.
SELECT count(*) AS rows_written FROM songs
