SELECT athlete_id, last_name, first_name, country, category, birth_date, origin FROM (
  SELECT athlete_id, last_name, first_name, country, category, birth_date, 'stored' AS origin FROM (
    SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY source_file, row_no) AS rn
    FROM a_rows JOIN workbooks w USING (source_file)
    WHERE w.received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
      AND athlete_id BETWEEN 1000000000 AND 1500000000
      AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
      AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
  ) WHERE rn = 1
)
UNION ALL
SELECT athlete_id, last_name, first_name, country, category, birth_date, 'batch' FROM (
  SELECT *, row_number() OVER (PARTITION BY athlete_id ORDER BY source_file, row_no) AS rn
  FROM a_rows JOIN workbooks w USING (source_file)
  WHERE NOT (w.received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
    AND athlete_id BETWEEN 1000000000 AND 1500000000
    AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
    AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL
    AND athlete_id NOT IN (
      SELECT athlete_id FROM a_rows JOIN workbooks w2 USING (source_file)
      WHERE w2.received_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
        AND athlete_id BETWEEN 1000000000 AND 1500000000
        AND last_name IS NOT NULL AND first_name IS NOT NULL AND country IS NOT NULL
        AND category IN ('feminin', 'masculin') AND birth_date IS NOT NULL)
) WHERE rn = 1
