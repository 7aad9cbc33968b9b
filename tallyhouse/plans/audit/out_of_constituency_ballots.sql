SELECT ballot.constituency_id AS ballot_constituency_id, candidates.constituency_id AS candidate_constituency_id,
       count(*) AS ballot_count, count(DISTINCT ballot.id) AS voter_count
FROM {decoded_ballots} AS ballot JOIN candidates ON candidates.id = candidate_id
WHERE ballot.id IS NOT NULL AND candidates.constituency_id IS NOT NULL
  AND ballot.constituency_id IS DISTINCT FROM candidates.constituency_id
GROUP BY ALL
