SELECT event_date, discipline, CAST(count(*) AS BIGINT) AS n_events,
  CAST(count(*) FILTER (WHERE form IN ('par equipe', 'par couple')) AS BIGINT) AS n_team_events
FROM sport_events GROUP BY event_date, discipline
