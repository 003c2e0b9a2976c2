SELECT row_number() OVER (ORDER BY wb_rank, phase, row_no, medal_ord) AS registration_id,
  event_id, participant_id,
  CASE WHEN participant_id < 1000000000 THEN 'team'
       WHEN participant_id BETWEEN 1000000000 AND 2000000000 THEN 'athlete' ELSE 'unknown' END AS kind
FROM (
  SELECT participant_id, event_id, wb_rank, phase, row_no, medal_ord,
    row_number() OVER (PARTITION BY participant_id, event_id ORDER BY wb_rank, phase, row_no, medal_ord) AS rn
  FROM (
    SELECT participant_id, event_id, 0 AS phase, source_file, row_no, 0 AS medal_ord FROM entry_rows
    UNION ALL
    SELECT participant_id, event_id, 1, source_file, row_no, medal_ord FROM medal_cells
  ) o JOIN (SELECT source_file, row_number() OVER (ORDER BY received_at, source_file) AS wb_rank FROM workbooks) w
    USING (source_file)
) WHERE rn = 1
