SELECT event_id, event_name, form, discipline, category, event_date, team_size FROM sport_events
