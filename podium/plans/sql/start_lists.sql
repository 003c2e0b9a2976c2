, broken AS (
  SELECT i.registration_id FROM individual_registrations i JOIN sport_events e USING (event_id) LEFT JOIN athletes a USING (athlete_id)
  WHERE e.form <> 'individuelle' OR (e.category <> 'mixte' AND e.category <> a.category)
  UNION ALL
  SELECT t.registration_id FROM team_registrations t JOIN sport_events e USING (event_id)
  LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
  WHERE e.form = 'individuelle' OR (e.form = 'par couple' AND COALESCE(s.n, 0) <> 2)
    OR (e.form = 'par equipe' AND e.team_size IS NOT NULL AND COALESCE(s.n, 0) <> e.team_size)
), starters AS (
  SELECT athlete_id AS participant_id, 'athlete' AS kind, country, [first_name || ' ' || last_name] AS names FROM athletes
  UNION ALL
  SELECT t.team_id, 'team', t.country, COALESCE(m.names, []) FROM teams t LEFT JOIN (
    SELECT team_id, list(first_name || ' ' || last_name ORDER BY athlete_id) AS names
    FROM memberships JOIN athletes USING (athlete_id) GROUP BY team_id) m USING (team_id)
)
SELECT event_id, row_number() OVER (PARTITION BY event_id ORDER BY country, participant_id) AS start_no,
  registration_id, participant_id, r.kind, country, names
FROM registrations r JOIN starters s USING (participant_id, kind)
WHERE event_id IN (SELECT event_id FROM sport_events) AND registration_id NOT IN (SELECT registration_id FROM broken)
