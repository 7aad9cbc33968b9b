WITH ballots AS {decoded_ballots},
unmatched AS (
    SELECT 'candidates' AS table_name, intake_id AS row_id, 'party_id' AS column_name, party_id AS missing_id
    FROM candidate_intake WHERE party_id NOT IN (SELECT id FROM parties)
    UNION ALL
    SELECT 'candidates', intake_id, 'constituency_id', constituency_id
    FROM candidate_intake WHERE constituency_id NOT IN (SELECT id FROM constituencies)
    UNION ALL
    SELECT 'voters', intake_id, 'constituency_id', constituency_id
    FROM voter_intake WHERE constituency_id NOT IN (SELECT id FROM constituencies)
    UNION ALL
    SELECT 'votes', msg_offset, 'voter_id', id FROM ballots WHERE id NOT IN (SELECT id FROM voters)
    UNION ALL
    SELECT 'votes', msg_offset, 'candidate_id', candidate_id
    FROM ballots WHERE candidate_id NOT IN (SELECT id FROM candidates)
)
SELECT * FROM unmatched WHERE missing_id IS NOT NULL
