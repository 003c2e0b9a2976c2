SELECT 'disciplines' AS table_name, CAST(count(*) AS BIGINT) AS n_rows FROM disciplines
UNION ALL SELECT 'teams', count(*) FROM teams
UNION ALL SELECT 'athletes', count(*) FROM athletes
UNION ALL SELECT 'memberships', count(*) FROM memberships
UNION ALL SELECT 'sport_events', count(*) FROM sport_events
UNION ALL SELECT 'registrations', count(*) FROM registrations
UNION ALL SELECT 'individual_registrations', count(*) FROM individual_registrations
UNION ALL SELECT 'team_registrations', count(*) FROM team_registrations
UNION ALL SELECT 'medals', count(*) FROM medals
