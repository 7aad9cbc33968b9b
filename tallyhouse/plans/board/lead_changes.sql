WITH new_highs AS (
    SELECT *
    FROM {decoded_updates}
    WHERE constituency_id IS NOT NULL
    QUALIFY coalesce(vote_count > max(vote_count) OVER (
        PARTITION BY constituency_id ORDER BY msg_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT msg_offset, constituency_id, candidate_id AS leader_id,
       lag(candidate_id) OVER (PARTITION BY constituency_id ORDER BY msg_offset) AS previous_leader_id, vote_count
FROM new_highs
QUALIFY leader_id IS DISTINCT FROM previous_leader_id
