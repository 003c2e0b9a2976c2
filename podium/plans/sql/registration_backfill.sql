SELECT registration_id, event_id, participant_id, kind FROM all_registrations WHERE backfilled
