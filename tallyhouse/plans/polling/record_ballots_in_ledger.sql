SELECT voter_id, candidate_id, voting_time, false AS is_new FROM votes
UNION ALL
SELECT id, candidate_id, min(voted_time), true
FROM {decoded_ballots} AS ballot
WHERE voted_time IS NOT NULL AND id IN (SELECT id FROM voters) AND candidate_id IN (SELECT id FROM candidates)
  AND NOT EXISTS (SELECT 1 FROM votes WHERE voter_id = ballot.id AND votes.candidate_id = ballot.candidate_id)
GROUP BY id, candidate_id
