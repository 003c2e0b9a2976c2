SELECT source_file, row_no, (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) AS event_id, (CASE WHEN regexp_full_match(trim(nbSportifsEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(nbSportifsEp, ' ') AS BIGINT) END) AS team_size, (CASE WHEN regexp_full_match(dateEp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(dateEp, 1, 10) AS DATE) END) AS event_date,
  list_filter([CASE WHEN (numEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(numEp, ' ') AS BIGINT) END) IS NULL) THEN 'numEp' END, CASE WHEN (nbSportifsEp IS NOT NULL AND (CASE WHEN regexp_full_match(trim(nbSportifsEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(nbSportifsEp, ' ') AS BIGINT) END) IS NULL) THEN 'nbSportifsEp' END,
               CASE WHEN (dateEp IS NOT NULL AND (CASE WHEN regexp_full_match(dateEp, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN TRY_CAST(substr(dateEp, 1, 10) AS DATE) END) IS NULL) THEN 'dateEp' END], lambda x: x IS NOT NULL) AS bad_columns
FROM e_clean
