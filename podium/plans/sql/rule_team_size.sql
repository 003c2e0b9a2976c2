SELECT t.registration_id, t.event_id, t.team_id AS participant_id, 'team_size' AS rule,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS n_members, e.team_size AS declared
FROM team_registrations t JOIN sport_events e USING (event_id) LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
WHERE e.form = 'par equipe' AND e.team_size IS NOT NULL AND COALESCE(s.n, 0) <> e.team_size
