WITH board AS {latest_votes_per_candidate},
lookup AS {candidate_lookup},
fields AS (
    SELECT candidate_id,
           unnest(['constituency_id', 'party_name', 'constituency_name', 'candidate_name', 'state']) AS finding,
           unnest([board.constituency_id, board.party_name, board.constituency_name, board.candidate_name,
                   board.state]) AS board_value,
           unnest([lookup.constituency_id, lookup.party_name, lookup.constituency_name, lookup.candidate_name,
                   lookup.state]) AS table_value
    FROM board JOIN lookup USING (candidate_id)
)
SELECT * FROM fields WHERE board_value IS DISTINCT FROM table_value
UNION ALL
SELECT candidate_id, 'never_reported', NULL, candidate_name FROM lookup ANTI JOIN board USING (candidate_id)
UNION ALL
SELECT candidate_id, 'not_in_lookup', candidate_name, NULL FROM board ANTI JOIN lookup USING (candidate_id)
