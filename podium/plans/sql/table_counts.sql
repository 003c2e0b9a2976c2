SELECT name, n_rows, n_rows > 0 AS non_empty FROM (
  SELECT 'gold' AS name, CAST(count(*) AS BIGINT) AS n_rows FROM medals WHERE medal = 'gold'
  UNION ALL SELECT 'silver', count(*) FROM medals WHERE medal = 'silver'
  UNION ALL SELECT 'bronze', count(*) FROM medals WHERE medal = 'bronze'
  UNION ALL SELECT 'athlete_ages', count(*) FROM athletes
  UNION ALL SELECT 'team_sizes', count(*) FROM teams
  UNION ALL SELECT 'gold_team_avg_age', count(*) FROM (
    SELECT DISTINCT t.team_id FROM medals m JOIN team_registrations t USING (registration_id, event_id)
    JOIN memberships ms ON ms.team_id = t.team_id JOIN athletes a ON a.athlete_id = ms.athlete_id
    WHERE m.medal = 'gold')
  UNION ALL SELECT 'medal_table', count(*) FROM medal_counts
)
