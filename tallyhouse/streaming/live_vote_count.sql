SELECT * FROM {votes_per_candidate}
