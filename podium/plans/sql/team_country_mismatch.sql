SELECT t.team_id, t.country, CAST(count(*) AS BIGINT) AS n_members_loaded,
  CAST(count(*) FILTER (WHERE a.country <> t.country) AS BIGINT) AS n_other_country
FROM teams t JOIN memberships m USING (team_id) JOIN athletes a USING (athlete_id)
GROUP BY t.team_id, t.country
HAVING count(*) FILTER (WHERE a.country <> t.country) > 0
