SELECT id AS athlete_id, n_rows, n_variants, list_filter([CASE WHEN d0 > 1 THEN 'nomSp' END, CASE WHEN d1 > 1 THEN 'prenomSp' END, CASE WHEN d2 > 1 THEN 'pays' END, CASE WHEN d3 > 1 THEN 'categorieSp' END, CASE WHEN d4 > 1 THEN 'dateNaisSp' END], lambda x: x IS NOT NULL) AS differing FROM (
  SELECT (CASE WHEN regexp_full_match(trim(numSp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numSp, ' ') AS BIGINT) END) AS id, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(DISTINCT (nomSp, prenomSp, pays, categorieSp, dateNaisSp)) AS BIGINT) AS n_variants, count(DISTINCT nomSp) + max(CASE WHEN nomSp IS NULL THEN 1 ELSE 0 END) AS d0, count(DISTINCT prenomSp) + max(CASE WHEN prenomSp IS NULL THEN 1 ELSE 0 END) AS d1, count(DISTINCT pays) + max(CASE WHEN pays IS NULL THEN 1 ELSE 0 END) AS d2, count(DISTINCT categorieSp) + max(CASE WHEN categorieSp IS NULL THEN 1 ELSE 0 END) AS d3, count(DISTINCT dateNaisSp) + max(CASE WHEN dateNaisSp IS NULL THEN 1 ELSE 0 END) AS d4
  FROM a_clean WHERE (CASE WHEN regexp_full_match(trim(numSp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numSp, ' ') AS BIGINT) END) IS NOT NULL GROUP BY 1
) WHERE n_variants > 1
