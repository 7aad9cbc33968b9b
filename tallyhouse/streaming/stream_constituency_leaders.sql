WITH counts AS (
    SELECT lookup.constituency_id, candidate_id, candidate_name, party_name, count(*) AS vote_count
    FROM {decoded_ballots} JOIN {candidate_lookup} AS lookup USING (candidate_id)
    WHERE id IS NOT NULL
    GROUP BY ALL
)
SELECT *, vote_count - coalesce(lead(vote_count) OVER race, 0) AS margin
FROM counts
WINDOW race AS (PARTITION BY constituency_id ORDER BY vote_count DESC, candidate_id)
QUALIFY row_number() OVER race = 1
