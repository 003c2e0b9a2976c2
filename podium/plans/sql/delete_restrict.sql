SELECT d.target, d.old_key AS key, e.canon IS NOT NULL AS exists,
  e.canon IS NOT NULL AND r.canon IS NOT NULL AS blocked
FROM (SELECT DISTINCT target, old_key,
        CASE WHEN target = 'discipline' THEN old_key ELSE CAST((CASE WHEN regexp_full_match(trim(old_key, ' '), '-?[0-9]+') THEN TRY_CAST(trim(old_key, ' ') AS BIGINT) END) AS VARCHAR) END AS canon
      FROM key_actions WHERE action = 'delete') d
LEFT JOIN (
  SELECT 'athlete' AS target, CAST(athlete_id AS VARCHAR) AS canon FROM athletes
  UNION ALL SELECT 'team', CAST(team_id AS VARCHAR) FROM teams
  UNION ALL SELECT 'event', CAST(event_id AS VARCHAR) FROM sport_events
  UNION ALL SELECT 'discipline', discipline FROM disciplines
) e ON e.target = d.target AND e.canon = d.canon
LEFT JOIN (
  SELECT DISTINCT 'athlete' AS target, CAST(athlete_id AS VARCHAR) AS canon FROM individual_registrations
  UNION ALL SELECT DISTINCT 'team', CAST(team_id AS VARCHAR) FROM team_registrations
  UNION ALL SELECT DISTINCT 'event', CAST(event_id AS VARCHAR) FROM registrations
  UNION ALL SELECT DISTINCT 'discipline', discipline FROM sport_events
) r ON r.target = d.target AND r.canon = d.canon
