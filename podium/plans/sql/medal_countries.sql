SELECT medal, event_id, registration_id, country FROM medal_countries
