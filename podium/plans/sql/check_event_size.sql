SELECT source_file, row_no, event_id, form, team_size, fails_default, fails_strict FROM (
  SELECT source_file, row_no, event_id, form, team_size,
    NOT (team_size IS NULL OR team_size > 0) AS fails_default,
    NOT COALESCE((form = 'individuelle' AND team_size IS NULL)
              OR (form = 'par equipe' AND (team_size IS NULL OR team_size > 0))
              OR (form = 'par couple' AND team_size = 2), false) AS fails_strict
  FROM (SELECT c.source_file, c.row_no, (CASE WHEN regexp_full_match(trim(c.numEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(c.numEp, ' ') AS BIGINT) END) AS event_id, s.formeEp AS form,
               c.nbSportifsEp AS size_text, (CASE WHEN regexp_full_match(trim(c.nbSportifsEp, ' '), '-?[0-9]+') THEN TRY_CAST(trim(c.nbSportifsEp, ' ') AS BIGINT) END) AS team_size
        FROM e_clean c JOIN event_sheet s USING (source_file, row_no))
  WHERE size_text IS NULL OR team_size IS NOT NULL
) WHERE fails_default OR fails_strict
