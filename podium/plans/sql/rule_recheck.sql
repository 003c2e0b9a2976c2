SELECT * FROM (
  WITH steps AS (
    SELECT source_file, row_number() OVER (ORDER BY received_at, source_file) AS step FROM workbooks
  ),
  delivered AS (
    SELECT s.step, d.source_file FROM steps s JOIN steps d ON d.step <= s.step
  ),
  events AS (
    SELECT step, event_id, form, category AS event_category, team_size FROM delivered JOIN e_rows USING (source_file)
    WHERE event_id IS NOT NULL AND event_name IS NOT NULL AND discipline IS NOT NULL
      AND form IN ('individuelle', 'par equipe', 'par couple') AND category IN ('feminin', 'masculin', 'mixte')
      AND (size_text IS NULL OR team_size > 0) AND (date_text IS NULL OR event_date IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY step, event_id ORDER BY source_file, row_no) = 1
  ),
  categories AS (
    SELECT step, athlete_id AS participant_id, category FROM delivered JOIN a_rows USING (source_file)
    WHERE athlete_id BETWEEN 1000000000 AND 1500000000
      AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
      AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY step, athlete_id ORDER BY source_file, row_no) = 1
  ),
  sizes AS (
    SELECT step, team_id AS participant_id, count(DISTINCT athlete_id) AS n FROM delivered JOIN a_rows USING (source_file)
    WHERE athlete_id IS NOT NULL AND team_id IS NOT NULL GROUP BY ALL
  ),
  pairs AS (
    SELECT DISTINCT step, participant_id, event_id FROM delivered JOIN (
      SELECT source_file, participant_id, event_id FROM entry_rows UNION ALL SELECT source_file, participant_id, event_id FROM medal_cells
    ) USING (source_file)
  ),
  judged AS (
    SELECT step, participant_id, event_id, CASE
      WHEN participant_id BETWEEN 1000000000 AND 2000000000 THEN
        CASE WHEN form <> 'individuelle' THEN 'individual_form' WHEN event_category <> 'mixte' AND event_category <> c.category THEN 'category' END
      WHEN participant_id < 1000000000 THEN
        CASE WHEN form = 'individuelle' THEN 'team_form' WHEN form = 'par couple' AND coalesce(n, 0) <> 2 THEN 'pair_size'
             WHEN form = 'par equipe' AND coalesce(n, 0) <> team_size THEN 'team_size' END
      END AS rule
    FROM pairs LEFT JOIN events USING (step, event_id) LEFT JOIN categories c USING (step, participant_id) LEFT JOIN sizes USING (step, participant_id)
  )
  SELECT a.participant_id, a.event_id, s.source_file, a.rule AS rule_then, z.rule AS rule_now
  FROM (SELECT * FROM judged QUALIFY row_number() OVER (PARTITION BY participant_id, event_id ORDER BY step) = 1) a
  JOIN (SELECT * FROM judged WHERE step = (SELECT max(step) FROM steps)) z USING (participant_id, event_id)
  JOIN steps s ON s.step = a.step
  WHERE a.rule IS DISTINCT FROM z.rule
)
