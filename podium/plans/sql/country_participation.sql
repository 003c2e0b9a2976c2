SELECT c.country,
  CAST((SELECT count(*) FROM athletes a WHERE a.country = c.country) AS BIGINT) AS n_athletes,
  CAST((SELECT count(*) FROM teams t WHERE t.country = c.country) AS BIGINT) AS n_teams,
  CAST((SELECT count(*) FROM individual_registrations i JOIN athletes a USING (athlete_id) WHERE a.country = c.country)
     + (SELECT count(*) FROM team_registrations r JOIN teams t USING (team_id) WHERE t.country = c.country) AS BIGINT) AS n_registrations,
  CAST((SELECT count(*) FROM medal_countries m WHERE m.country = c.country) AS BIGINT) AS n_medals
FROM (SELECT country FROM athletes UNION SELECT country FROM teams) c
