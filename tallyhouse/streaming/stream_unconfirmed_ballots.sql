SELECT msg_offset, id AS voter_id, candidate_id, voted_time
FROM {parse_ballots} AS ballot
WHERE id IS NOT NULL AND candidate_id IS NOT NULL AND voted_time IS NOT NULL
  AND NOT EXISTS (
      SELECT 1 FROM votes
      WHERE votes.voter_id = ballot.id AND votes.candidate_id = ballot.candidate_id
        AND abs(voting_time - epoch(voted_time)) <= 60
  )
