-- Reference tables of a full load, as DuckDB CTEs over the raw sheet views
-- athlete_sheet, event_sheet, entry_sheet and result_sheet. Missing-value
-- tokens become NULL; ids parse after trimming spaces; dates parse from
-- YYYY-MM-DD with an optional time. "First" is lowest (source_file, row_no).
-- Cleaned raw sheets: each cell NULL when missing, otherwise its exact text.
a_clean AS (
  SELECT source_file, row_no,
    CASE WHEN numSp IS NULL OR numSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numSp) = 'null' THEN NULL ELSE numSp END AS numSp,
    CASE WHEN nomSp IS NULL OR nomSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomSp) = 'null' THEN NULL ELSE nomSp END AS nomSp,
    CASE WHEN prenomSp IS NULL OR prenomSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(prenomSp) = 'null' THEN NULL ELSE prenomSp END AS prenomSp,
    CASE WHEN pays IS NULL OR pays IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(pays) = 'null' THEN NULL ELSE pays END AS pays,
    CASE WHEN categorieSp IS NULL OR categorieSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(categorieSp) = 'null' THEN NULL ELSE categorieSp END AS categorieSp,
    CASE WHEN dateNaisSp IS NULL OR dateNaisSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateNaisSp) = 'null' THEN NULL ELSE dateNaisSp END AS dateNaisSp,
    CASE WHEN numEq IS NULL OR numEq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEq) = 'null' THEN NULL ELSE numEq END AS numEq
  FROM athlete_sheet
),
e_clean AS (
  SELECT source_file, row_no,
    CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END AS numEp,
    CASE WHEN nomEp IS NULL OR nomEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomEp) = 'null' THEN NULL ELSE nomEp END AS nomEp,
    CASE WHEN formeEp IS NULL OR formeEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(formeEp) = 'null' THEN NULL ELSE formeEp END AS formeEp,
    CASE WHEN nomDi IS NULL OR nomDi IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomDi) = 'null' THEN NULL ELSE nomDi END AS nomDi,
    CASE WHEN categorieEp IS NULL OR categorieEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(categorieEp) = 'null' THEN NULL ELSE categorieEp END AS categorieEp,
    CASE WHEN nbSportifsEp IS NULL OR nbSportifsEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nbSportifsEp) = 'null' THEN NULL ELSE nbSportifsEp END AS nbSportifsEp,
    CASE WHEN dateEp IS NULL OR dateEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateEp) = 'null' THEN NULL ELSE dateEp END AS dateEp
  FROM event_sheet
),
n_clean AS (
  SELECT source_file, row_no,
    CASE WHEN numIn IS NULL OR numIn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numIn) = 'null' THEN NULL ELSE numIn END AS numIn,
    CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END AS numEp
  FROM entry_sheet
),
r_clean AS (
  SELECT source_file, row_no,
    CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END AS numEp,
    CASE WHEN gold IS NULL OR gold IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(gold) = 'null' THEN NULL ELSE gold END AS gold,
    CASE WHEN silver IS NULL OR silver IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(silver) = 'null' THEN NULL ELSE silver END AS silver,
    CASE WHEN bronze IS NULL OR bronze IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(bronze) = 'null' THEN NULL ELSE bronze END AS bronze
  FROM result_sheet
),
a_rows AS (
  SELECT source_file, row_no,
    CASE WHEN regexp_full_match(trim(CASE WHEN numSp IS NULL OR numSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numSp) = 'null' THEN NULL ELSE numSp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numSp IS NULL OR numSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numSp) = 'null' THEN NULL ELSE numSp END, ' ') AS BIGINT) END AS athlete_id,
    CASE WHEN nomSp IS NULL OR nomSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomSp) = 'null' THEN NULL ELSE nomSp END AS last_name,
    CASE WHEN prenomSp IS NULL OR prenomSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(prenomSp) = 'null' THEN NULL ELSE prenomSp END AS first_name,
    CASE WHEN pays IS NULL OR pays IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(pays) = 'null' THEN NULL ELSE pays END AS country,
    CASE WHEN categorieSp IS NULL OR categorieSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(categorieSp) = 'null' THEN NULL ELSE categorieSp END AS category,
    CASE WHEN regexp_full_match(CASE WHEN dateNaisSp IS NULL OR dateNaisSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateNaisSp) = 'null' THEN NULL ELSE dateNaisSp END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(CASE WHEN dateNaisSp IS NULL OR dateNaisSp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateNaisSp) = 'null' THEN NULL ELSE dateNaisSp END, 1, 10) AS DATE) END AS birth_date,
    CASE WHEN regexp_full_match(trim(CASE WHEN numEq IS NULL OR numEq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEq) = 'null' THEN NULL ELSE numEq END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEq IS NULL OR numEq IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEq) = 'null' THEN NULL ELSE numEq END, ' ') AS BIGINT) END AS team_id
  FROM athlete_sheet
),
e_rows AS (
  SELECT source_file, row_no,
    CASE WHEN regexp_full_match(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' ') AS BIGINT) END AS event_id,
    CASE WHEN nomEp IS NULL OR nomEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomEp) = 'null' THEN NULL ELSE nomEp END AS event_name,
    CASE WHEN formeEp IS NULL OR formeEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(formeEp) = 'null' THEN NULL ELSE formeEp END AS form,
    CASE WHEN nomDi IS NULL OR nomDi IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nomDi) = 'null' THEN NULL ELSE nomDi END AS discipline,
    CASE WHEN categorieEp IS NULL OR categorieEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(categorieEp) = 'null' THEN NULL ELSE categorieEp END AS category,
    CASE WHEN nbSportifsEp IS NULL OR nbSportifsEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nbSportifsEp) = 'null' THEN NULL ELSE nbSportifsEp END AS size_text,
    CASE WHEN regexp_full_match(trim(CASE WHEN nbSportifsEp IS NULL OR nbSportifsEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nbSportifsEp) = 'null' THEN NULL ELSE nbSportifsEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN nbSportifsEp IS NULL OR nbSportifsEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(nbSportifsEp) = 'null' THEN NULL ELSE nbSportifsEp END, ' ') AS BIGINT) END AS team_size,
    CASE WHEN dateEp IS NULL OR dateEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateEp) = 'null' THEN NULL ELSE dateEp END AS date_text,
    CASE WHEN regexp_full_match(CASE WHEN dateEp IS NULL OR dateEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateEp) = 'null' THEN NULL ELSE dateEp END, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(CASE WHEN dateEp IS NULL OR dateEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(dateEp) = 'null' THEN NULL ELSE dateEp END, 1, 10) AS DATE) END AS event_date
  FROM event_sheet
),
athletes AS (
  SELECT athlete_id, last_name, first_name, country, category, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY source_file, row_no) AS rn
    FROM a_rows
    WHERE athlete_id BETWEEN 1000000000 AND 1500000000
      AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
      AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
  ) WHERE rn = 1
),
teams AS (
  SELECT team_id, country FROM (
    SELECT team_id, country, row_number() OVER (PARTITION BY team_id ORDER BY source_file, row_no) AS rn
    FROM a_rows WHERE team_id IS NOT NULL
  ) WHERE rn = 1 AND country IS NOT NULL AND team_id BETWEEN 1 AND 100000000
),
memberships AS (
  SELECT DISTINCT athlete_id, team_id FROM a_rows WHERE athlete_id IS NOT NULL AND team_id IS NOT NULL
),
disciplines AS (
  SELECT DISTINCT discipline FROM e_rows WHERE discipline IS NOT NULL
),
sport_events AS (
  SELECT event_id, event_name, form, discipline, category, event_date, team_size FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY source_file, row_no) AS rn
    FROM e_rows
    WHERE event_id IS NOT NULL AND event_name IS NOT NULL AND discipline IS NOT NULL
      AND form IN ('individuelle', 'par equipe', 'par couple')
      AND category IN ('feminin', 'masculin', 'mixte')
      AND (size_text IS NULL OR team_size > 0)
      AND (date_text IS NULL OR event_date IS NOT NULL)
  ) WHERE rn = 1
),
entry_rows AS (
  SELECT * FROM (
    SELECT source_file, row_no, CASE WHEN regexp_full_match(trim(CASE WHEN numIn IS NULL OR numIn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numIn) = 'null' THEN NULL ELSE numIn END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numIn IS NULL OR numIn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numIn) = 'null' THEN NULL ELSE numIn END, ' ') AS BIGINT) END AS participant_id, CASE WHEN regexp_full_match(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' ') AS BIGINT) END AS event_id FROM entry_sheet
  ) WHERE participant_id IS NOT NULL AND event_id IS NOT NULL
),
medal_cells AS (
  SELECT * FROM (
    SELECT source_file, row_no, 'gold' AS medal, 0 AS medal_ord, CASE WHEN regexp_full_match(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' ') AS BIGINT) END AS event_id, CASE WHEN regexp_full_match(trim(CASE WHEN gold IS NULL OR gold IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(gold) = 'null' THEN NULL ELSE gold END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN gold IS NULL OR gold IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(gold) = 'null' THEN NULL ELSE gold END, ' ') AS BIGINT) END AS participant_id FROM result_sheet
    UNION ALL
    SELECT source_file, row_no, 'silver', 1, CASE WHEN regexp_full_match(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' ') AS BIGINT) END, CASE WHEN regexp_full_match(trim(CASE WHEN silver IS NULL OR silver IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(silver) = 'null' THEN NULL ELSE silver END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN silver IS NULL OR silver IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(silver) = 'null' THEN NULL ELSE silver END, ' ') AS BIGINT) END FROM result_sheet
    UNION ALL
    SELECT source_file, row_no, 'bronze', 2, CASE WHEN regexp_full_match(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN numEp IS NULL OR numEp IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numEp) = 'null' THEN NULL ELSE numEp END, ' ') AS BIGINT) END, CASE WHEN regexp_full_match(trim(CASE WHEN bronze IS NULL OR bronze IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(bronze) = 'null' THEN NULL ELSE bronze END, ' '), '-?[0-9]+') THEN TRY_CAST(trim(CASE WHEN bronze IS NULL OR bronze IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(bronze) = 'null' THEN NULL ELSE bronze END, ' ') AS BIGINT) END FROM result_sheet
  ) WHERE event_id IS NOT NULL AND participant_id IS NOT NULL
),
results_long AS (
  SELECT source_file, row_no, medal, event_id, participant_id,
    row_number() OVER (ORDER BY source_file, row_no, medal_ord) AS seq
  FROM (SELECT DISTINCT * FROM medal_cells)
),
reg_pairs AS (
  SELECT participant_id, event_id, phase, source_file, row_no, medal_ord FROM (
    SELECT *, row_number() OVER (PARTITION BY participant_id, event_id
                                 ORDER BY phase, source_file, row_no, medal_ord) AS rn
    FROM (
      SELECT participant_id, event_id, 0 AS phase, source_file, row_no, 0 AS medal_ord FROM entry_rows
      UNION ALL
      SELECT participant_id, event_id, 1, source_file, row_no, medal_ord FROM medal_cells
    )
  ) WHERE rn = 1
),
all_registrations AS (
  SELECT row_number() OVER (ORDER BY phase, source_file, row_no, medal_ord) AS registration_id,
    event_id, participant_id,
    CASE WHEN participant_id < 1000000000 THEN 'team'
         WHEN participant_id BETWEEN 1000000000 AND 2000000000 THEN 'athlete'
         ELSE 'unknown' END AS kind,
    phase = 1 AS backfilled
  FROM reg_pairs
),
registrations AS (
  SELECT registration_id, event_id, participant_id, kind FROM all_registrations
),
individual_registrations AS (
  SELECT registration_id, event_id, participant_id AS athlete_id FROM all_registrations WHERE kind = 'athlete'
),
team_registrations AS (
  SELECT registration_id, event_id, participant_id AS team_id FROM all_registrations WHERE kind = 'team'
),
medals AS (
  SELECT w.event_id, w.medal, r.registration_id FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id, medal ORDER BY source_file, row_no) AS rn
    FROM medal_cells
  ) w JOIN all_registrations r USING (participant_id, event_id)
  WHERE w.rn = 1
),
medal_countries AS (
  SELECT m.medal, m.event_id, m.registration_id, COALESCE(t.country, a.country) AS country
  FROM medals m
  JOIN all_registrations r USING (registration_id, event_id)
  LEFT JOIN teams t ON r.kind = 'team' AND t.team_id = r.participant_id
  LEFT JOIN athletes a ON r.kind = 'athlete' AND a.athlete_id = r.participant_id
),
medal_counts AS (
  SELECT country,
    CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
    CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
    CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
    CAST(count(*) AS BIGINT) AS total
  FROM medal_countries GROUP BY country
)
