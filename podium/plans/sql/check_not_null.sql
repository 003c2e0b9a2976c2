SELECT source_file, row_no, 'numSp' AS column_name FROM a_clean WHERE numSp IS NULL
UNION ALL
SELECT source_file, row_no, 'nomSp' AS column_name FROM a_clean WHERE nomSp IS NULL
UNION ALL
SELECT source_file, row_no, 'prenomSp' AS column_name FROM a_clean WHERE prenomSp IS NULL
UNION ALL
SELECT source_file, row_no, 'pays' AS column_name FROM a_clean WHERE pays IS NULL
UNION ALL
SELECT source_file, row_no, 'categorieSp' AS column_name FROM a_clean WHERE categorieSp IS NULL
UNION ALL
SELECT source_file, row_no, 'dateNaisSp' AS column_name FROM a_clean WHERE dateNaisSp IS NULL
