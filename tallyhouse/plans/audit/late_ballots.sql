WITH lags AS (
    SELECT constituency_id, (max(voted_time) OVER (ORDER BY msg_offset))::BIGINT - voted_time AS seconds_behind
    FROM {decoded_ballots}
    WHERE voted_time IS NOT NULL
)
SELECT constituency_id, count(*) AS timed_ballots, count(*) FILTER (seconds_behind > 60) AS late_count,
       max(seconds_behind) AS max_lag_seconds
FROM lags
GROUP BY constituency_id
