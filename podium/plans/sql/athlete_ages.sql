SELECT athlete_id, last_name, first_name, country, category, birth_date,
  CAST(trunc(date_diff('day', birth_date, DATE '2026-01-01') / 365.25) AS BIGINT) AS age
FROM athletes
