SELECT constituency_id, list(id ORDER BY id) AS candidate_ids, count(*) AS candidate_count,
       (SELECT count(*) FROM voters WHERE voters.constituency_id = candidates.constituency_id) AS voter_count
FROM candidates
WHERE constituency_id IS NOT NULL
GROUP BY constituency_id
