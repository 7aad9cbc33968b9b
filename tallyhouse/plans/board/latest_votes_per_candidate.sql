SELECT * EXCLUDE (msg_offset), msg_offset
FROM {decoded_updates}
QUALIFY row_number() OVER (PARTITION BY candidate_id ORDER BY vote_count DESC, msg_offset DESC) = 1
