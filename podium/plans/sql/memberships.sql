SELECT athlete_id, team_id FROM memberships
