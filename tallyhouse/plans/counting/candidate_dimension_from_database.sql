SELECT * FROM {candidate_dimension}
