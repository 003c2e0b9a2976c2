SELECT w.source_file, s.sheet, list_contains(w.sheets, s.sheet) AS present,
  CAST(COALESCE(c.n, 0) AS BIGINT) AS n_rows
FROM workbooks w
CROSS JOIN (VALUES ('LesSportifsEQ'), ('LesEpreuves'), ('LesInscriptions'), ('LesResultats')) s(sheet)
LEFT JOIN (
  SELECT 'LesSportifsEQ' AS sheet, source_file, count(*) AS n FROM athlete_sheet GROUP BY source_file
  UNION ALL SELECT 'LesEpreuves', source_file, count(*) FROM event_sheet GROUP BY source_file
  UNION ALL SELECT 'LesInscriptions', source_file, count(*) FROM entry_sheet GROUP BY source_file
  UNION ALL SELECT 'LesResultats', source_file, count(*) FROM result_sheet GROUP BY source_file
) c ON c.sheet = s.sheet AND c.source_file = w.source_file
