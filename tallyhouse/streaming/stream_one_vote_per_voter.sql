WITH counted AS (
    SELECT constituency_id, candidate_id
    FROM {decoded_ballots}
    WHERE id IS NOT NULL AND candidate_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY msg_offset) = 1
)
SELECT constituency_id, candidate_id, count(*) AS vote_count FROM counted GROUP BY ALL
