SELECT t.team_id, tm.country, CAST(COALESCE(s.n, 0) AS BIGINT) AS n_members, t.gold, t.silver, t.bronze, t.total FROM (
  SELECT r.team_id,
    CAST(count(*) FILTER (WHERE medal = 'gold') AS BIGINT) AS gold,
    CAST(count(*) FILTER (WHERE medal = 'silver') AS BIGINT) AS silver,
    CAST(count(*) FILTER (WHERE medal = 'bronze') AS BIGINT) AS bronze,
    CAST(count(*) AS BIGINT) AS total
  FROM medals m JOIN team_registrations r USING (registration_id, event_id)
  GROUP BY r.team_id
) t LEFT JOIN teams tm USING (team_id)
LEFT JOIN (SELECT team_id, count(*) AS n FROM memberships GROUP BY team_id) s USING (team_id)
