SELECT m.event_id, m.medal, m.registration_id FROM medals m
WHERE m.registration_id NOT IN (SELECT registration_id FROM (SELECT registration_id, event_id, participant_id, rule FROM (
  SELECT registration_id, event_id, participant_id, rule,
    row_number() OVER (PARTITION BY registration_id ORDER BY ord) AS rn
  FROM (
    SELECT i.registration_id, i.event_id, i.athlete_id AS participant_id, 'individual_form' AS rule, 1 AS ord
    FROM individual_registrations i JOIN sport_events e USING (event_id) WHERE e.form <> 'individuelle'
    UNION ALL
    SELECT i.registration_id, i.event_id, i.athlete_id, 'category', 2
    FROM individual_registrations i JOIN sport_events e USING (event_id) JOIN athletes a USING (athlete_id)
    WHERE e.category <> 'mixte' AND e.category <> a.category
    UNION ALL
    SELECT t.registration_id, t.event_id, t.team_id, 'team_form', 3
    FROM team_registrations t JOIN sport_events e USING (event_id) WHERE e.form = 'individuelle'
    UNION ALL
    SELECT t.registration_id, t.event_id, t.team_id, 'pair_size', 4
    FROM team_registrations t JOIN sport_events e USING (event_id) LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
    WHERE e.form = 'par couple' AND COALESCE(s.n, 0) <> 2
    UNION ALL
    SELECT t.registration_id, t.event_id, t.team_id, 'team_size', 5
    FROM team_registrations t JOIN sport_events e USING (event_id) LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
    WHERE e.form = 'par equipe' AND e.team_size IS NOT NULL AND COALESCE(s.n, 0) <> e.team_size
  )
) WHERE rn = 1))
