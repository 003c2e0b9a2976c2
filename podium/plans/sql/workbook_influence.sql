SELECT * FROM (
  -- Every load without one workbook, and the full load, whose missing workbook is ''.
  WITH loads AS (
    SELECT w.source_file AS gone, f.source_file FROM (SELECT source_file FROM workbooks UNION ALL SELECT '') w, (
      SELECT source_file FROM athlete_sheet UNION SELECT source_file FROM result_sheet
    ) f WHERE w.source_file <> f.source_file
  ),
  winners AS (
    SELECT gone, event_id, medal, participant_id FROM loads JOIN medal_cells USING (source_file)
    QUALIFY row_number() OVER (PARTITION BY gone, event_id, medal ORDER BY source_file, row_no) = 1
  ),
  countries AS (
    SELECT * FROM (
      SELECT gone, team_id AS participant_id, country FROM loads JOIN a_rows USING (source_file)
      WHERE team_id BETWEEN 1 AND 100000000
      QUALIFY row_number() OVER (PARTITION BY gone, team_id ORDER BY source_file, row_no) = 1
    )
    UNION ALL
    SELECT * FROM (
      SELECT gone, athlete_id, country FROM loads JOIN a_rows USING (source_file)
      WHERE athlete_id BETWEEN 1000000000 AND 1500000000
        AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
        AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY gone, athlete_id ORDER BY source_file, row_no) = 1
    )
  ),
  held AS (
    SELECT * FROM winners LEFT JOIN countries USING (gone, participant_id)
  ),
  medal_changes AS (
    SELECT w.source_file, count(*) FILTER (n.participant_id IS NULL) AS n_lost, count(*) FILTER (n.participant_id <> o.participant_id) AS n_new_holder,
      count(*) FILTER (n.participant_id = o.participant_id AND n.country IS DISTINCT FROM o.country) AS n_new_country
    FROM workbooks w JOIN held o ON o.gone = '' LEFT JOIN held n ON n.gone = w.source_file AND n.event_id = o.event_id AND n.medal = o.medal
    GROUP BY ALL
  ),
  tallies AS (
    SELECT gone, coalesce('=' || country, '') AS country,
      [count(*) FILTER (medal = 'gold'), count(*) FILTER (medal = 'silver'), count(*) FILTER (medal = 'bronze')] AS n
    FROM held GROUP BY ALL
  ),
  country_changes AS (
    SELECT source_file, count(*) AS n_countries FROM (
      SELECT w.source_file, c.country FROM workbooks w, (SELECT DISTINCT country FROM tallies) c
      LEFT JOIN tallies o ON o.gone = '' AND o.country = c.country LEFT JOIN tallies n ON n.gone = w.source_file AND n.country = c.country
      WHERE coalesce(o.n, [0, 0, 0]) <> coalesce(n.n, [0, 0, 0])
    ) GROUP BY ALL
  )
  SELECT source_file, coalesce(n_lost, 0) AS n_lost, coalesce(n_new_holder, 0) AS n_new_holder, coalesce(n_new_country, 0) AS n_new_country,
    coalesce(n_countries, 0) AS n_countries
  FROM workbooks LEFT JOIN medal_changes USING (source_file) LEFT JOIN country_changes USING (source_file)
)
