SELECT athlete_id, last_name, first_name, country, category, birth_date FROM athletes
