SELECT voter_id, count(*) AS vote_count, list(candidate_id ORDER BY voting_time, candidate_id) AS candidate_ids,
       min(voting_time) AS first_time, max(voting_time) AS last_time
FROM votes
GROUP BY voter_id
HAVING count(*) > 1
