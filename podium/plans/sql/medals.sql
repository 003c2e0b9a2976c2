SELECT event_id, medal, registration_id FROM medals
