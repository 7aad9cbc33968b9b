WITH checked AS (
    SELECT msg_offset, ballot.id AS voter_id, candidate_id, voted_time,
           CASE WHEN ballot.id IS NULL OR candidate_id IS NULL OR voted_time IS NULL THEN 'incomplete'
                WHEN voters.id IS NULL THEN 'unknown_voter'
                WHEN candidates.id IS NULL THEN 'unknown_candidate'
                WHEN (voters.constituency_id = candidates.constituency_id) IS NOT TRUE THEN 'wrong_constituency'
           END AS fault
    FROM {decoded_ballots} AS ballot
    LEFT JOIN voters ON voters.id = ballot.id
    LEFT JOIN candidates ON candidates.id = candidate_id
)
SELECT msg_offset, voter_id,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER in_turn = 1 THEN 'valid'
            WHEN candidate_id = first_value(candidate_id) OVER in_turn
             AND voted_time = first_value(voted_time) OVER in_turn THEN 'resent'
            ELSE 'second_vote' END AS verdict
FROM checked
WINDOW in_turn AS (PARTITION BY voter_id, fault ORDER BY voted_time, msg_offset)
