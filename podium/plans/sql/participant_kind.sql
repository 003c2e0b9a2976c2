SELECT participant_text, participant_id,
  CASE WHEN participant_id < 1000000000 THEN 'team'
       WHEN participant_id BETWEEN 1000000000 AND 2000000000 THEN 'athlete'
       ELSE 'unknown' END AS kind
FROM (
  SELECT DISTINCT numIn AS participant_text,
    CASE WHEN regexp_full_match(trim(numIn, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numIn, ' ') AS BIGINT) END AS participant_id
  FROM entry_sheet
  WHERE NOT (numIn IS NULL OR numIn IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan') OR lower(numIn) = 'null')
)
