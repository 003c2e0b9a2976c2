SELECT registration_id, event_id, participant_id, kind, reason, backfilled FROM (
  SELECT r.*, CASE
    WHEN r.kind = 'unknown' THEN 'unknown_kind'
    WHEN r.kind = 'athlete' AND r.participant_id NOT IN (SELECT athlete_id FROM athletes) THEN 'no_athlete'
    WHEN r.kind = 'team' AND r.participant_id NOT IN (SELECT team_id FROM teams) THEN 'no_team' END AS reason
  FROM all_registrations r
) WHERE reason IS NOT NULL
