, old_rows AS (
  SELECT 'athletes' AS table_name, CAST(athlete_id AS VARCHAR) AS row_key,
    {'last_name': last_name, 'first_name': first_name, 'country': country, 'category': category, 'birth_date': CAST(birth_date AS VARCHAR)}::JSON AS r FROM athletes
  UNION ALL SELECT 'teams', CAST(team_id AS VARCHAR), {'country': country}::JSON FROM teams
  UNION ALL SELECT 'sport_events', CAST(event_id AS VARCHAR), {'event_name': event_name, 'form': form, 'discipline': discipline,
    'category': category, 'event_date': CAST(event_date AS VARCHAR), 'team_size': team_size}::JSON FROM sport_events
  UNION ALL SELECT 'medals', event_id || '/' || medal, {'participant_id': participant_id}::JSON FROM medals JOIN registrations USING (registration_id, event_id)
),
new_rows AS (
  WITH athlete_sheet AS (SELECT * FROM main.athlete_sheet WHERE source_file <> 'incoming/wb000000001.xlsx'),
  event_sheet AS (SELECT * FROM main.event_sheet WHERE source_file <> 'incoming/wb000000001.xlsx'),
  entry_sheet AS (SELECT * FROM main.entry_sheet WHERE source_file <> 'incoming/wb000000001.xlsx'),
  result_sheet AS (SELECT * FROM main.result_sheet WHERE source_file <> 'incoming/wb000000001.xlsx'),
  /* load_tables */
  SELECT 'athletes' AS table_name, CAST(athlete_id AS VARCHAR) AS row_key,
    {'last_name': last_name, 'first_name': first_name, 'country': country, 'category': category, 'birth_date': CAST(birth_date AS VARCHAR)}::JSON AS r FROM athletes
  UNION ALL SELECT 'teams', CAST(team_id AS VARCHAR), {'country': country}::JSON FROM teams
  UNION ALL SELECT 'sport_events', CAST(event_id AS VARCHAR), {'event_name': event_name, 'form': form, 'discipline': discipline,
    'category': category, 'event_date': CAST(event_date AS VARCHAR), 'team_size': team_size}::JSON FROM sport_events
  UNION ALL SELECT 'medals', event_id || '/' || medal, {'participant_id': participant_id}::JSON FROM medals JOIN registrations USING (registration_id, event_id)
)
SELECT table_name, row_key, CASE WHEN n.r IS NULL THEN 'removed' WHEN o.r IS NULL THEN 'added' ELSE 'changed' END AS change,
  CASE WHEN n.r IS NULL OR o.r IS NULL THEN []::VARCHAR[]
       ELSE list_filter(json_keys(o.r), lambda k: json_extract(o.r, '$.' || k) IS DISTINCT FROM json_extract(n.r, '$.' || k)) END AS changed_columns
FROM old_rows o FULL JOIN new_rows n USING (table_name, row_key)
WHERE o.r IS DISTINCT FROM n.r
