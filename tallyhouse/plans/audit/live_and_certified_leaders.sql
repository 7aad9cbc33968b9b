WITH live AS {stream_constituency_leaders},
certified AS (
    SELECT * FROM {certified_results}
    WHERE vote_count > 0
    QUALIFY row_number() OVER (PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) = 1
)
SELECT constituency_id, live.candidate_id AS live_leader_id, live.vote_count AS live_votes,
       certified.candidate_id AS certified_leader_id, certified.vote_count AS certified_votes,
       live.candidate_id IS NOT DISTINCT FROM certified.candidate_id AS same_leader
FROM live FULL JOIN certified USING (constituency_id)
