SELECT source_file, row_no, 'numSp' AS column_name, athlete_id AS value FROM a_rows
WHERE athlete_id IS NOT NULL AND athlete_id NOT BETWEEN 1000000000 AND 1500000000
UNION ALL
SELECT source_file, row_no, 'numEq', team_id FROM a_rows
WHERE team_id IS NOT NULL AND team_id NOT BETWEEN 1 AND 100000000
