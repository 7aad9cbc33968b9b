SELECT constituency_id, constituency_name, candidate_name, party_name, vote_count
FROM {flagged_standings}
WHERE is_leader
ORDER BY constituency_name NULLS FIRST, constituency_id
