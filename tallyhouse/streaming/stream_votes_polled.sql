SELECT * FROM {votes_polled_per_constituency}
