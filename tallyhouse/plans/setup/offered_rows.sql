-- The rows offered to all five tables. A column that a row's table lacks is null.
SELECT list_kind AS table_name, file_name AS source_name, entry_no::BIGINT AS row_id, id, name,
       CASE WHEN list_kind = 'constituencies' THEN state END AS state
FROM {read_register_files}
WHERE list_kind IN ('parties', 'constituencies')
UNION ALL BY NAME
SELECT 'candidates' AS table_name, 'candidate_intake' AS source_name, intake_id AS row_id, * FROM candidate_intake
UNION ALL BY NAME
SELECT 'voters' AS table_name, 'voter_intake' AS source_name, intake_id AS row_id, * FROM voter_intake
UNION ALL BY NAME
SELECT 'votes' AS table_name, 'ballot_messages' AS source_name, msg_offset AS row_id,
       id AS voter_id, candidate_id, voted_time AS voting_time
FROM {decoded_ballots}
