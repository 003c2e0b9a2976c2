SELECT r.source_file, r.row_no, r.medal, r.event_id, r.participant_id, m.registration_id AS kept_registration_id
FROM (SELECT *, min(seq) OVER (PARTITION BY event_id, medal) AS first_seq FROM results_long) r
LEFT JOIN medals m USING (event_id, medal)
WHERE r.seq > r.first_seq
