SELECT team_id, country FROM teams
