SELECT constituency_id, candidate_id,
       '{' || concat_ws(',',
           '"constituency_id":' || to_json(constituency_id), '"candidate_id":' || to_json(candidate_id),
           '"vote_count":' || vote_count, '"party_name":' || to_json(party_name),
           '"constituency_name":' || to_json(constituency_name), '"candidate_name":' || to_json(candidate_name),
           '"state":' || to_json(state)
       ) || '}' AS msg_value
FROM {votes_per_candidate}
