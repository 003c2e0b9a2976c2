SELECT team_id,
  sign(s) * floor((abs(s) * 800 + n * 1461) / (2 * n * 1461)) / 100.0 AS avg_age
FROM (
  SELECT tr.team_id, CAST(sum(d.days) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n
  FROM (SELECT DISTINCT team_id FROM medals m JOIN team_registrations t USING (registration_id, event_id)
        WHERE m.medal = 'gold') tr
  JOIN (SELECT DISTINCT ms.team_id, date_diff('day', a.birth_date, DATE '2026-01-01') AS days
        FROM memberships ms JOIN athletes a USING (athlete_id)) d USING (team_id)
  GROUP BY tr.team_id
)
