SELECT 'event_sheet' AS sheet_table, source_file, row_no, first_value(source_file) OVER w AS first_source_file,
  first_value(row_no) OVER w AS first_row_no
FROM e_rows WHERE event_id IS NOT NULL
WINDOW w AS (PARTITION BY event_id ORDER BY source_file, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER w > 1
UNION ALL
SELECT 'athlete_sheet', source_file, row_no, first_value(source_file) OVER w2, first_value(row_no) OVER w2
FROM a_rows WHERE athlete_id IS NOT NULL AND team_id IS NOT NULL
WINDOW w2 AS (PARTITION BY athlete_id, team_id ORDER BY source_file, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER w2 > 1
