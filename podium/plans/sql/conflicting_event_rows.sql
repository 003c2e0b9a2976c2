SELECT id AS event_id, n_rows, n_variants, list_filter([CASE WHEN d0 > 1 THEN 'nomEp' END, CASE WHEN d1 > 1 THEN 'formeEp' END, CASE WHEN d2 > 1 THEN 'nomDi' END, CASE WHEN d3 > 1 THEN 'categorieEp' END, CASE WHEN d4 > 1 THEN 'nbSportifsEp' END, CASE WHEN d5 > 1 THEN 'dateEp' END], lambda x: x IS NOT NULL) AS differing FROM (
  SELECT (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) AS id, CAST(count(*) AS BIGINT) AS n_rows,
    CAST(count(DISTINCT (nomEp, formeEp, nomDi, categorieEp, nbSportifsEp, dateEp)) AS BIGINT) AS n_variants, count(DISTINCT nomEp) + max(CASE WHEN nomEp IS NULL THEN 1 ELSE 0 END) AS d0, count(DISTINCT formeEp) + max(CASE WHEN formeEp IS NULL THEN 1 ELSE 0 END) AS d1, count(DISTINCT nomDi) + max(CASE WHEN nomDi IS NULL THEN 1 ELSE 0 END) AS d2, count(DISTINCT categorieEp) + max(CASE WHEN categorieEp IS NULL THEN 1 ELSE 0 END) AS d3, count(DISTINCT nbSportifsEp) + max(CASE WHEN nbSportifsEp IS NULL THEN 1 ELSE 0 END) AS d4, count(DISTINCT dateEp) + max(CASE WHEN dateEp IS NULL THEN 1 ELSE 0 END) AS d5
  FROM e_clean WHERE (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) IS NOT NULL GROUP BY 1
) WHERE n_variants > 1
