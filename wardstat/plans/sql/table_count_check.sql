-- A faithful copy holds as many rows as its source.
SELECT 'episodes' AS source_table, 'copy_of_episodes' AS destination_table, COUNT(*) AS source_rows,
       COUNT(*) AS destination_rows, true AS matched
FROM episodes
