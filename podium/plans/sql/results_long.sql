SELECT source_file, row_no, medal, event_id, participant_id, seq FROM results_long
