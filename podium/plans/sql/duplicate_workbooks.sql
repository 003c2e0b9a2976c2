SELECT source_file, duplicate_of FROM (
  SELECT c.source_file, min(c.source_file) OVER (PARTITION BY c.content) AS duplicate_of
  FROM (
    SELECT source_file, string_agg(r, chr(30) ORDER BY r) AS content FROM (
      SELECT DISTINCT source_file, 'a' || CAST(row_no AS VARCHAR) || to_json([numSp, nomSp, prenomSp, pays, categorieSp, dateNaisSp, numEq]) AS r FROM athlete_sheet
      UNION SELECT DISTINCT source_file, 'e' || CAST(row_no AS VARCHAR) || to_json([numEp, nomEp, formeEp, nomDi, categorieEp, nbSportifsEp, dateEp]) FROM event_sheet
      UNION SELECT DISTINCT source_file, 'n' || CAST(row_no AS VARCHAR) || to_json([numIn, numEp]) FROM entry_sheet
      UNION SELECT DISTINCT source_file, 'r' || CAST(row_no AS VARCHAR) || to_json([numEp, gold, silver, bronze]) FROM result_sheet
    ) GROUP BY source_file
  ) c
) WHERE source_file <> duplicate_of
