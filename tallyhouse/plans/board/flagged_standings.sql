-- The standings, with each constituency's leader marked.
SELECT * EXCLUDE (msg_offset),
       constituency_id IS NOT NULL
           AND row_number() OVER (PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id) = 1 AS is_leader
FROM {latest_votes_per_candidate}
