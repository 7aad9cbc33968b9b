SELECT constituency_id, date_trunc('minute', voted_time) AS minute_start, count(*) AS ballot_count
FROM {parse_ballots}
WHERE id IS NOT NULL AND voted_time IS NOT NULL
GROUP BY ALL
