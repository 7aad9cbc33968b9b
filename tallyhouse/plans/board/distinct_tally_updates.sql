SELECT min(msg_offset) AS first_offset, * EXCLUDE (msg_offset), count(*) AS copies
FROM {decoded_updates}
GROUP BY ALL
