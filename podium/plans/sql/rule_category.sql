SELECT i.registration_id, i.event_id, i.athlete_id AS participant_id, 'category' AS rule
FROM individual_registrations i JOIN sport_events e USING (event_id) JOIN athletes a USING (athlete_id)
WHERE e.category <> 'mixte' AND e.category <> a.category
