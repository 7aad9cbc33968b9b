SELECT * EXCLUDE (msg_time) REPLACE (make_timestamp(voted_time * 1000000::BIGINT) AS voted_time)
FROM {decoded_ballots}
