SELECT entity, expected, actual, expected = actual AS ok FROM (
  SELECT 'events' AS entity,
    CAST((SELECT count(DISTINCT numEp) + max(CASE WHEN numEp IS NULL THEN 1 ELSE 0 END) FROM e_clean) AS BIGINT) AS expected,
    CAST((SELECT count(*) FROM sport_events) AS BIGINT) AS actual
  UNION ALL
  SELECT 'athletes',
    CAST((SELECT count(DISTINCT numSp) + max(CASE WHEN numSp IS NULL THEN 1 ELSE 0 END) FROM a_clean) AS BIGINT),
    CAST((SELECT count(*) FROM athletes) AS BIGINT)
)
