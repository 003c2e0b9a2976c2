SELECT t.registration_id, t.event_id, t.team_id AS participant_id, 'pair_size' AS rule,
  CAST(COALESCE(s.n, 0) AS BIGINT) AS n_members
FROM team_registrations t JOIN sport_events e USING (event_id) LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
WHERE e.form = 'par couple' AND COALESCE(s.n, 0) <> 2
