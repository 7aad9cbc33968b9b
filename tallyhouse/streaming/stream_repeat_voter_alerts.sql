SELECT id AS voter_id, count(*) AS distinct_votes, count(DISTINCT candidate_id) AS distinct_candidates,
       min(voted_time) AS first_vote, max(voted_time) AS last_vote
FROM (SELECT DISTINCT id, candidate_id, voted_time FROM {parse_ballots})
WHERE id IS NOT NULL AND candidate_id IS NOT NULL AND voted_time IS NOT NULL
GROUP BY id
HAVING count(*) > 1
