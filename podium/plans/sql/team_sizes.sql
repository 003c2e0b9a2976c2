SELECT t.team_id, CAST(count(m.athlete_id) AS BIGINT) AS n_members
FROM teams t LEFT JOIN memberships m ON m.team_id = t.team_id
GROUP BY t.team_id
