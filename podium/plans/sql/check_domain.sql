SELECT 'event_sheet' AS sheet_table, source_file, row_no, 'formeEp' AS column_name, formeEp AS value
FROM e_clean WHERE formeEp IS NOT NULL AND formeEp NOT IN ('individuelle', 'par equipe', 'par couple')
UNION ALL
SELECT 'event_sheet', source_file, row_no, 'categorieEp', categorieEp
FROM e_clean WHERE categorieEp IS NOT NULL AND categorieEp NOT IN ('feminin', 'masculin', 'mixte')
UNION ALL
SELECT 'athlete_sheet', source_file, row_no, 'categorieSp', categorieSp
FROM a_clean WHERE categorieSp IS NOT NULL AND categorieSp NOT IN ('feminin', 'masculin')
