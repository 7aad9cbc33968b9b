SELECT * EXCLUDE (party_id, constituency_id) FROM {candidate_lookup}
