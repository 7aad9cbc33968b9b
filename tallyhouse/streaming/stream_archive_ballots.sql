SELECT CASE WHEN id IS NOT NULL AND candidate_id IS NOT NULL THEN date_trunc('hour', voted_time) END AS voted_hour,
       count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset
FROM {parse_ballots}
GROUP BY ALL
