SELECT 'athlete_sheet' AS sheet_table, 'numSp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numSp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numSp) AS BIGINT) AS n_distinct, CAST(max(length(numSp)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'nomSp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE nomSp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT nomSp) AS BIGINT) AS n_distinct, CAST(max(length(nomSp)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'prenomSp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE prenomSp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT prenomSp) AS BIGINT) AS n_distinct, CAST(max(length(prenomSp)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'pays' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE pays IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT pays) AS BIGINT) AS n_distinct, CAST(max(length(pays)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'categorieSp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE categorieSp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT categorieSp) AS BIGINT) AS n_distinct, CAST(max(length(categorieSp)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'dateNaisSp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE dateNaisSp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT dateNaisSp) AS BIGINT) AS n_distinct, CAST(max(length(dateNaisSp)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'athlete_sheet' AS sheet_table, 'numEq' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numEq IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numEq) AS BIGINT) AS n_distinct, CAST(max(length(numEq)) AS BIGINT) AS max_chars FROM a_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'numEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numEp) AS BIGINT) AS n_distinct, CAST(max(length(numEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'nomEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE nomEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT nomEp) AS BIGINT) AS n_distinct, CAST(max(length(nomEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'formeEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE formeEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT formeEp) AS BIGINT) AS n_distinct, CAST(max(length(formeEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'nomDi' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE nomDi IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT nomDi) AS BIGINT) AS n_distinct, CAST(max(length(nomDi)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'categorieEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE categorieEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT categorieEp) AS BIGINT) AS n_distinct, CAST(max(length(categorieEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'nbSportifsEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE nbSportifsEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT nbSportifsEp) AS BIGINT) AS n_distinct, CAST(max(length(nbSportifsEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'event_sheet' AS sheet_table, 'dateEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE dateEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT dateEp) AS BIGINT) AS n_distinct, CAST(max(length(dateEp)) AS BIGINT) AS max_chars FROM e_clean
UNION ALL
SELECT 'entry_sheet' AS sheet_table, 'numIn' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numIn IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numIn) AS BIGINT) AS n_distinct, CAST(max(length(numIn)) AS BIGINT) AS max_chars FROM n_clean
UNION ALL
SELECT 'entry_sheet' AS sheet_table, 'numEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numEp) AS BIGINT) AS n_distinct, CAST(max(length(numEp)) AS BIGINT) AS max_chars FROM n_clean
UNION ALL
SELECT 'result_sheet' AS sheet_table, 'numEp' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE numEp IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT numEp) AS BIGINT) AS n_distinct, CAST(max(length(numEp)) AS BIGINT) AS max_chars FROM r_clean
UNION ALL
SELECT 'result_sheet' AS sheet_table, 'gold' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE gold IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT gold) AS BIGINT) AS n_distinct, CAST(max(length(gold)) AS BIGINT) AS max_chars FROM r_clean
UNION ALL
SELECT 'result_sheet' AS sheet_table, 'silver' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE silver IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT silver) AS BIGINT) AS n_distinct, CAST(max(length(silver)) AS BIGINT) AS max_chars FROM r_clean
UNION ALL
SELECT 'result_sheet' AS sheet_table, 'bronze' AS column_name, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE bronze IS NULL) AS BIGINT) AS n_missing, CAST(count(DISTINCT bronze) AS BIGINT) AS n_distinct, CAST(max(length(bronze)) AS BIGINT) AS max_chars FROM r_clean
