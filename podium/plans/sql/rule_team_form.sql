SELECT t.registration_id, t.event_id, t.team_id AS participant_id, 'team_form' AS rule
FROM team_registrations t JOIN sport_events e USING (event_id) WHERE e.form = 'individuelle'
