SELECT sheet, reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT sheet, unnest(reasons) AS reason FROM (
    SELECT 'LesSportifsEQ' AS sheet, list_filter([
      CASE WHEN numSp IS NULL THEN 'missing_key' END,
      CASE WHEN (numSp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numSp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numSp, ' ') AS BIGINT) END) IS NULL) THEN 'bad_integer' END,
      CASE WHEN (CASE WHEN regexp_full_match(trim(numSp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numSp, ' ') AS BIGINT) END) NOT BETWEEN 1000000000 AND 1500000000 THEN 'out_of_range' END,
      CASE WHEN nomSp IS NULL OR prenomSp IS NULL OR pays IS NULL OR categorieSp IS NULL OR dateNaisSp IS NULL THEN 'missing_value' END,
      CASE WHEN categorieSp NOT IN ('feminin', 'masculin') THEN 'bad_domain' END,
      CASE WHEN (dateNaisSp IS NOT NULL AND (CASE WHEN regexp_full_match(dateNaisSp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(dateNaisSp, 1, 10) AS DATE) END) IS NULL) THEN 'bad_date' END], lambda x: x IS NOT NULL) AS reasons FROM a_clean
    UNION ALL SELECT 'LesEpreuves', list_filter([
      CASE WHEN numEp IS NULL THEN 'missing_key' END,
      CASE WHEN (numEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) IS NULL) OR (nbSportifsEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nbSportifsEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(nbSportifsEp, ' ') AS BIGINT) END) IS NULL) THEN 'bad_integer' END,
      CASE WHEN nomEp IS NULL OR formeEp IS NULL OR nomDi IS NULL OR categorieEp IS NULL THEN 'missing_value' END,
      CASE WHEN formeEp NOT IN ('individuelle', 'par equipe', 'par couple') OR categorieEp NOT IN ('feminin', 'masculin', 'mixte') THEN 'bad_domain' END,
      CASE WHEN (CASE WHEN regexp_full_match(trim(nbSportifsEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(nbSportifsEp, ' ') AS BIGINT) END) <= 0 THEN 'bad_size' END,
      CASE WHEN (dateEp IS NOT NULL AND (CASE WHEN regexp_full_match(dateEp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(dateEp, 1, 10) AS DATE) END) IS NULL) THEN 'bad_date' END], lambda x: x IS NOT NULL) FROM e_clean
    UNION ALL SELECT 'LesInscriptions', list_filter([
      CASE WHEN numIn IS NULL OR numEp IS NULL THEN 'missing_key' END,
      CASE WHEN (numIn IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numIn, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numIn, ' ') AS BIGINT) END) IS NULL) OR (numEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) IS NULL) THEN 'bad_integer' END], lambda x: x IS NOT NULL) FROM n_clean
    UNION ALL SELECT 'LesResultats', list_filter([
      CASE WHEN numEp IS NULL THEN 'missing_key' END,
      CASE WHEN (numEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) IS NULL) OR (gold IS NOT NULL AND (CASE WHEN regexp_full_match(trim(gold, ' '), '-?[0-9]+') THEN TRY_CAST(trim(gold, ' ') AS BIGINT) END) IS NULL) OR (silver IS NOT NULL AND (CASE WHEN regexp_full_match(trim(silver, ' '), '-?[0-9]+') THEN TRY_CAST(trim(silver, ' ') AS BIGINT) END) IS NULL) OR (bronze IS NOT NULL AND (CASE WHEN regexp_full_match(trim(bronze, ' '), '-?[0-9]+') THEN TRY_CAST(trim(bronze, ' ') AS BIGINT) END) IS NULL) THEN 'bad_integer' END], lambda x: x IS NOT NULL) FROM r_clean
  )
) GROUP BY sheet, reason
