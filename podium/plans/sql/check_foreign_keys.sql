SELECT 'sport_events.discipline' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM sport_events c WHERE c.discipline IS NOT NULL AND NOT EXISTS (SELECT 1 FROM disciplines p WHERE p.discipline = c.discipline)
UNION ALL
SELECT 'memberships.athlete_id' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM memberships c WHERE c.athlete_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM athletes p WHERE p.athlete_id = c.athlete_id)
UNION ALL
SELECT 'memberships.team_id' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM memberships c WHERE c.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_id = c.team_id)
UNION ALL
SELECT 'registrations.event_id' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM registrations c WHERE c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sport_events p WHERE p.event_id = c.event_id)
UNION ALL
SELECT 'individual_registrations.registration' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM individual_registrations c WHERE c.registration_id IS NOT NULL AND c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registrations p WHERE p.registration_id = c.registration_id AND p.event_id = c.event_id)
UNION ALL
SELECT 'individual_registrations.athlete_id' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM individual_registrations c WHERE c.athlete_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM athletes p WHERE p.athlete_id = c.athlete_id)
UNION ALL
SELECT 'team_registrations.registration' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM team_registrations c WHERE c.registration_id IS NOT NULL AND c.event_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM registrations p WHERE p.registration_id = c.registration_id AND p.event_id = c.event_id)
UNION ALL
SELECT 'team_registrations.team_id' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM team_registrations c WHERE c.team_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_id = c.team_id)
UNION ALL
SELECT 'medals.gold' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM medals c WHERE c.registration_id IS NOT NULL AND c.event_id IS NOT NULL AND c.medal = 'gold' AND NOT EXISTS (SELECT 1 FROM registrations p WHERE p.registration_id = c.registration_id AND p.event_id = c.event_id)
UNION ALL
SELECT 'medals.silver' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM medals c WHERE c.registration_id IS NOT NULL AND c.event_id IS NOT NULL AND c.medal = 'silver' AND NOT EXISTS (SELECT 1 FROM registrations p WHERE p.registration_id = c.registration_id AND p.event_id = c.event_id)
UNION ALL
SELECT 'medals.bronze' AS fk, CAST(count(*) AS BIGINT) AS n_orphans FROM medals c WHERE c.registration_id IS NOT NULL AND c.event_id IS NOT NULL AND c.medal = 'bronze' AND NOT EXISTS (SELECT 1 FROM registrations p WHERE p.registration_id = c.registration_id AND p.event_id = c.event_id)
