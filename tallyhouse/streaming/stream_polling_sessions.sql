WITH silences AS (
    SELECT constituency_id, voted_time,
           epoch(voted_time) - lag(epoch(voted_time)) OVER (PARTITION BY constituency_id ORDER BY voted_time) AS silence
    FROM {parse_ballots}
    WHERE id IS NOT NULL AND constituency_id IS NOT NULL AND voted_time IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY constituency_id ORDER BY voted_time) AS session_no
    FROM silences
)
SELECT constituency_id, min(voted_time) AS first_vote, max(voted_time) AS last_vote, count(*) AS ballot_count
FROM numbered
GROUP BY constituency_id, session_no
