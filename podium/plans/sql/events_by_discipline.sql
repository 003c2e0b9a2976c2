SELECT DISTINCT event_name, form FROM sport_events WHERE discipline = 'Ski alpin' ORDER BY event_name, form
