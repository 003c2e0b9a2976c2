SELECT i.registration_id, i.event_id, i.athlete_id AS participant_id, 'individual_form' AS rule
FROM individual_registrations i JOIN sport_events e USING (event_id) WHERE e.form <> 'individuelle'
