SELECT registration_id, event_id, participant_id,
  CASE kind WHEN 'athlete' THEN 'individual' WHEN 'team' THEN 'team' ELSE 'unknown' END AS subtype
FROM all_registrations
