SELECT * FROM (
  WITH steps AS (
    SELECT source_file, row_number() OVER (ORDER BY received_at, source_file) AS step FROM workbooks
  ),
  delivered AS (
    SELECT s.step, d.source_file FROM steps s JOIN steps d ON d.step <= s.step
  ),
  winners AS (
    SELECT step, event_id, medal, participant_id FROM delivered JOIN medal_cells USING (source_file)
    QUALIFY row_number() OVER (PARTITION BY step, event_id, medal ORDER BY source_file, row_no) = 1
  ),
  countries AS (
    SELECT * FROM (
      SELECT step, team_id AS participant_id, country FROM delivered JOIN a_rows USING (source_file)
      WHERE team_id BETWEEN 1 AND 100000000
      QUALIFY row_number() OVER (PARTITION BY step, team_id ORDER BY source_file, row_no) = 1
    )
    UNION ALL
    SELECT * FROM (
      SELECT step, athlete_id, country FROM delivered JOIN a_rows USING (source_file)
      WHERE athlete_id BETWEEN 1000000000 AND 1500000000
        AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
        AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY step, athlete_id ORDER BY source_file, row_no) = 1
    )
  ),
  ranked AS (
    SELECT *, rank() OVER (PARTITION BY step ORDER BY gold DESC, silver DESC, bronze DESC, total DESC, country ASC NULLS FIRST) AS rank
    FROM (
      SELECT step, country, count(*) FILTER (medal = 'gold') AS gold, count(*) FILTER (medal = 'silver') AS silver,
        count(*) FILTER (medal = 'bronze') AS bronze, count(*) AS total
      FROM winners LEFT JOIN countries USING (step, participant_id) GROUP BY step, country
    )
  )
  SELECT r.step, s.source_file, r.country, r.gold, r.silver, r.bronze, r.total, r.rank, p.rank AS previous_rank
  FROM ranked r JOIN steps s ON s.step = r.step
  LEFT JOIN ranked p ON p.step = r.step - 1 AND p.country IS NOT DISTINCT FROM r.country
)
